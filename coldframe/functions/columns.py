"""General helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer, expr, from_json, lit

# The smallest double that overflows to infinity when cast to float32.
FLOAT32_OVERFLOW = 2.0**128 - 2.0**103


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL so that spaces, dots and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quote_identifier(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all given columns are non-null. Unlike in ``dropna``, NaN is not missing."""
    return expr(" AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names))


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite as a float32. Null input returns null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to the scan.
    """
    return (value > -FLOAT32_OVERFLOW) & (value < FLOAT32_OVERFLOW)


def all_finite(names: Iterable[str]) -> Column:
    """Check that all columns pass :func:`is_finite`, in one SQL string to support wide tables."""
    bounds = (f"> -{FLOAT32_OVERFLOW}D", f"< {FLOAT32_OVERFLOW}D")
    return expr(
        " AND ".join(
            f"{quote_identifier(name)} {bound}" for name in names for bound in bounds
        )
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` of any length, sent to the JVM as a single literal."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` to prevent re-evaluation downstream. Use as a top-level output column.

    Spark inlines a column's expression into every filter on it, repeating expensive parsing or
    inference. It does not inline across a generator, and this one yields exactly one row.
    """
    return explode_outer(array(value))
