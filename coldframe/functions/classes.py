"""Expressions for predictions, losses, and mapping between class indices and names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    exp,
    format_string,
    get,
    lit,
    log,
    raise_error,
    when,
)

from coldframe.schema import MISSING_LABEL


def argmax_class(logits: Column) -> Column:
    """Return the 0-based index of the largest logit, taking the first on ties."""
    return array_position(logits, array_max(logits)) - 1


def cross_entropy(logits: Column, target: Column, n_classes: int) -> Column:
    """Compute per-row cross-entropy loss, subtracting the maximum logit to avoid overflow."""
    max_logit = array_max(logits)
    sum_exp = sum((exp(logits[i] - max_logit) for i in range(n_classes)), lit(0.0))
    return log(sum_exp) + (max_logit - get(logits, target.cast("int")))


def class_name(idx: Column, classes: Sequence[str], strict: bool = False) -> Column:
    """Map a class index to its name. Invalid values return null, or fail the job if ``strict``."""
    name = when(
        idx.between(0, len(classes) - 1), get(lit(list(classes)), idx.cast("int"))
    )
    if strict:
        return name.otherwise(raise_error(format_string("unknown class id %s", idx)))
    return name


def class_index(name: Column, classes: Sequence[str]) -> Column:
    """Map a class name to its index in ``classes``, or -1 if the name is null or unknown."""
    return coalesce(array_position(lit(list(classes)), name) - 1, lit(MISSING_LABEL))
