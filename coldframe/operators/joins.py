"""Joins that handle skewed join keys.

Spark only splits a skewed partition automatically when both sides of the join come directly from
a shuffle and the partition is several times larger than the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from coldframe.functions.columns import column
from coldframe.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 5_000
# Number of most frequent keys to treat as hot even if they would not fill a partition.
HOTTEST_KEYS = 256

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20


@dataclass(frozen=True)
class KeyProfile:
    """A key column's minimum and maximum, and its hot keys as estimated from a sample."""

    low: object
    high: object
    hot: list


def profile_key(df: DataFrame, key: str) -> KeyProfile:
    """Profile a key column in one pass. Hot keys affect only partitioning, not query results.

    Any key with more rows than an average partition is hot. There cannot be more such keys than
    partitions, so the list is bounded regardless of table size.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    sampled_key = when(rand(0) < SAMPLE_FRACTION, struct(column(key))).alias("drawn")
    grouped = df.select(column(key).alias("key"), sampled_key).rollup("drawn")
    bounds = F.min("key"), F.max("key")
    counts_df = grouped.agg(
        grouping("drawn").alias("total"), count("*").alias("n"), *bounds
    )
    candidates_df = counts_df.where(
        f"total = 1 OR drawn IS NOT NULL AND n >= {MIN_HOT_ROWS * SAMPLE_FRACTION}"
    )
    top_rows = candidates_df.orderBy(desc("total"), desc("n")).take(
        1 + max(HOTTEST_KEYS, n_partitions)
    )
    if not top_rows:
        return KeyProfile(None, None, [])
    grand_total, *key_counts = top_rows
    n_skewed = sum(
        row.n > SAMPLE_FRACTION * grand_total.n / n_partitions for row in key_counts
    )
    hot_key_counts = key_counts[: max(HOTTEST_KEYS, n_skewed)]
    return KeyProfile(*grand_total[-2:], [row.drawn[0] for row in hot_key_counts])


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent keys, estimated from a sample."""
    return profile_key(df, key).hot


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Check whether the key is in ``values``, which may include null. Never evaluates to null."""
    is_in_values = column(key).isin([value for value in values if value is not None])
    return when(column(key).isNull(), None in values).otherwise(is_in_values)


def filter_to_key_range(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is between the minimum and maximum key of ``other_df``.

    The bounds are pushed down to the scan, so a daily load skips most of the lake when ids
    increase over time.
    """
    min_key, max_key = other_df.agg(F.min(column(key)), F.max(column(key))).first()
    return df.where(column(key).between(lit(min_key), lit(max_key)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to reduce skew.

    The salt is derived from the row's input partition id, which is stable across retries. Only
    the hot-key rows of ``lookup_df`` are replicated, once per salt value.
    """
    hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup_df, key, how)
    n_salts = when(
        null_safe_isin(key, hot_keys), 4 * get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is within the size limits, otherwise a salted join."""
    sizes_df = lookup_df.selectExpr("octet_length(to_json(struct(*))) AS size")
    n_rows, n_bytes = sizes_df.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    if n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, how)
