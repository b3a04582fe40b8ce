"""Vectorized map-side aggregation of examples, one Arrow batch at a time."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from coldframe.operators.examples import to_matrix

Columns = Mapping[str, Sequence]


def condense(
    examples_df: DataFrame,
    n_features: int,
    aggregate_fn: Callable[..., Columns],
    schema: StructType | str,
    *extra_cols: Column,
) -> DataFrame:
    """Return the rows produced by ``aggregate_fn(inputs, targets, *extra_cols)`` per Arrow batch.

    ``mapInArrow`` is the natural fit, but Spark 4.1 recomputes its batch size after every row,
    which on narrow rows costs ten times as much as the arithmetic. A scalar UDF that returns
    the result in the first row of each batch is three times as fast.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(ArrayType(spark_schema))
    def aggregate_batch(vectors: pa.Array, *arrays: pa.Array) -> pa.Array:
        columns = aggregate_fn(
            to_matrix(vectors, n_features), *(arr.to_numpy() for arr in arrays)
        )
        rows = pa.record_batch(dict(columns), schema=arrow_schema).to_struct_array()
        offsets = np.append(0, np.full(len(vectors), len(rows))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, rows, mask=pa.array(np.arange(len(vectors)) > 0)
        )

    return examples_df.select(
        inline(aggregate_batch.asNondeterministic()("features", "target", *extra_cols))
    )


def sum_over_examples(
    examples_df: DataFrame,
    n_features: int,
    keys: Columns,
    metrics_fn: Callable[[np.ndarray, np.ndarray], Columns],
) -> DataFrame:
    """Sum the columns returned by ``metrics_fn`` over all examples, grouped by ``keys``.

    ``metrics_fn(inputs, targets)`` returns one value per key row. Tasks emit only partial sums,
    so shuffle size does not grow with the row count. All sums are 0 for empty input.
    """
    zero_metrics = metrics_fn(np.empty((n_features, 0)), np.empty(0, np.int64))
    zeros_df = examples_df.sparkSession.createDataFrame(
        pa.table({**keys, **zero_metrics})
    )

    def compute_batch_metrics(inputs: np.ndarray, targets: np.ndarray) -> Columns:
        return {**keys, **metrics_fn(inputs.astype(np.float64), targets)}

    partial_sums_df = condense(
        examples_df, n_features, compute_batch_metrics, zeros_df.schema
    ).union(zeros_df.coalesce(1))
    return partial_sums_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in zero_metrics)
    )
