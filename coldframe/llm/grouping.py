"""Add group aggregates to every row, using salting to spread large groups across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from coldframe.session import get_shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add aggregate columns such as ``first=(F.min, "doc_id")``, computed per group of ``keys``.

    Equivalent to a window partitioned by ``keys``, which must not be null. Groups are salted by the
    ``salt_by`` column, so a task merges only one partial aggregate per salt. Each aggregate function
    must be able to merge its own partial results, as ``min``, ``max`` and ``sum`` can. ``df`` is
    read twice.
    """
    n_salts = lit(get_shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn("salt", pmod(xxhash64(salt_by), n_salts))
    partial_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    merged_df = partial_df.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted_df.join(merged_df, [*keys, "salt"]).drop("salt")
