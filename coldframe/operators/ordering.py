"""Distributed prefix sums for tables too large to sort in a single task."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from coldframe.functions.columns import column
from coldframe.session import materialize
from coldframe.sources.frames import from_rows


def add_prefix_sums(
    df: DataFrame,
    order_by: str,
    count_cols: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each expression in ``count_cols``, named after its key.

    Sums restart in each ``per`` group. Group keys must be low-cardinality and non-null, and
    ``order_by`` must be unique within each group. The table is range-partitioned, and each
    partition's running sum is offset by the totals of the preceding partitions. Spark picks range
    boundaries by sampling, so the partitions are materialized to keep a recomputation from
    changing them.
    """
    keys = ["_range", *per]
    order_col = column(order_by)
    partitioned_df = df.repartitionByRange(*per, order_col).withColumn(
        "_range", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df, "ranges")

    # Small enough to collect: one row per shuffle partition, plus one per group boundary.
    subtotals_df = materialized_df.groupBy(keys).agg(
        *(F.sum(count).alias(name) for name, count in count_cols.items())
    )
    offsets, running_totals = [], defaultdict(Counter)
    for row in sorted(subtotals_df.collect()):
        group = row[1 : len(keys)]
        offsets.append(
            (
                row["_range"],
                *group,
                *(running_totals[group][name] for name in count_cols),
            )
        )
        running_totals[group].update({name: row[name] for name in count_cols})

    cumulative_window = (
        Window.partitionBy(keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: col(name) + F.sum(count).over(cumulative_window) - count
        for name, count in count_cols.items()
    }
    offsets_df = from_rows(df.sparkSession, offsets, subtotals_df.schema)
    return (
        materialized_df.join(broadcast(offsets_df), keys)
        .withColumns(prefix_sums)
        .drop("_range")
    )
