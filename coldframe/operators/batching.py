"""Shuffle a table deterministically and split it into shards and mini-batches."""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    max_by,
    md5,
    min_by,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from coldframe.functions.columns import column, long_array
from coldframe.session import get_shuffle_partitions

# Use enough hash buckets to balance the load across tasks, capped at 2 ** 18 in total.
BUCKETS_PER_TASK = 256
MAX_BUCKET_BITS = 18

# Approximate minimum rows per task, to avoid over-partitioning small tables.
MIN_ROWS_PER_TASK = 20_000

# Duplicates of a row are distributed across tasks in chunks of this size.
COPIES_PER_RUN = 2**16


@dataclass(frozen=True)
class ShuffledRows:
    """A DataFrame with a consecutive, zero-based ``position`` column, and its row count."""

    rows: DataFrame
    n_rows: int


def shuffle_rows(
    df: DataFrame, key: str = "row_id", seed: int = 0, contiguous: bool = False
) -> ShuffledRows:
    """Assign row positions ordered by ``md5("<seed>:<key>")``. The key must be unique.

    The order depends only on the seed and keys, so it is stable across task retries and clusters.
    To avoid a global sort, rows are bucketed evenly by the digest's leading bits. A row's position
    is its rank within the bucket plus the total size of the preceding buckets.

    Buckets are assigned to partitions round-robin, so large batches are spread over all tasks. With
    ``contiguous``, each partition gets one range of positions, which keeps small batches together.
    """
    max_partitions = get_shuffle_partitions(df.sparkSession)
    bits = min((max_partitions * BUCKETS_PER_TASK).bit_length(), MAX_BUCKET_BITS)
    digest = md5(concat(lit(f"{seed}:"), column(key).cast("string")))
    bucket = shiftright(conv(substring(digest, 1, 6), 16, 10).cast("int"), 24 - bits)

    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    if None in bucket_sizes:
        raise ValueError(f"{bucket_sizes[None]} rows have no {key} to be shuffled by")
    offsets = [
        0,
        *accumulate(bucket_sizes.get(bucket_id, 0) for bucket_id in range(2**bits)),
    ]

    n_rows = offsets.pop()
    n_partitions = max(1, min(max_partitions, math.ceil(n_rows / MIN_ROWS_PER_TASK)))
    if contiguous:
        bucket, offsets = _renumber_buckets_contiguously(bucket, offsets, n_partitions)

    # Digests do not compress, so recompute them after the shuffle to reduce shuffle size.
    partitioned = df.repartitionById(n_partitions, bucket)
    bucketed = partitioned.withColumns({"_digest": unhex(digest), "_bucket": bucket})

    bucket_window = Window.partitionBy("_bucket").orderBy("_digest", column(key))
    position = (
        get(long_array(offsets), "_bucket") + row_number().over(bucket_window) - 1
    )
    numbered = bucketed.withColumn("position", position)
    return ShuffledRows(numbered.drop("_digest", "_bucket"), n_rows)


def _renumber_buckets_contiguously(
    bucket: Column, offsets: list[int], n_partitions: int
) -> tuple[Column, list[int]]:
    """Remap buckets and offsets so round-robin assignment gives each partition adjacent buckets.

    With two partitions, buckets 0 to 5 become 0, 2, 4, 1, 3, 5.
    """
    per_partition = math.ceil(len(offsets) / n_partitions)
    renumbered = bucket % per_partition * n_partitions + (bucket / per_partition).cast(
        "int"
    )
    padded = offsets + [0] * (per_partition * n_partitions - len(offsets))
    return renumbered, [
        offset for i in range(per_partition) for offset in padded[i::per_partition]
    ]


def with_shuffle_key(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a pseudorandom shuffle key, ``lot``, without requiring a unique row ID.

    The key is a hash of the row and its index among its duplicates, so each duplicate gets its own
    key and the result is independent of partitioning. Duplicates are indexed by counting them and
    exploding the counts back into rows.
    """
    cols = list(map(column, df.columns))
    chunk_starts = explode(sequence(lit(0), col("_copies") - 1, lit(COPIES_PER_RUN)))
    chunks = (
        df.groupBy(*cols)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", chunk_starts)
    )
    rebalanced = chunks.where("_first = 0").union(
        chunks.where("_first > 0").repartition("_first")
    )
    chunk_end = least(col("_first") + COPIES_PER_RUN, "_copies") - 1
    exploded = rebalanced.withColumn("_copy", explode(sequence("_first", chunk_end)))
    return exploded.select(*cols, xxhash64(lit(seed), *cols, "_copy").alias("lot"))


def assign_shards(shuffled: ShuffledRows, workers: int = 2) -> DataFrame:
    """Assign rows to shards round-robin by position, adding ``shard`` and ``padded`` columns.

    Shards are padded to equal size by repeating rows from the start of the shuffled order.
    """
    n_positions = shuffled.n_rows + -shuffled.n_rows % workers
    positions = sequence("position", lit(n_positions - 1), lit(shuffled.n_rows))
    return shuffled.rows.withColumn("position", explode(positions)).withColumns(
        {
            "shard": (col("position") % workers).cast("int"),
            "padded": col("position") >= shuffled.n_rows,
        }
    )


def assign_steps(
    shuffled: ShuffledRows, workers: int = 2, batch_size: int = 64
) -> DataFrame:
    """Add ``shard`` and ``step`` columns so each worker processes ``batch_size`` rows per step."""
    step = expr(f"position div {workers * batch_size}")
    return assign_shards(shuffled, workers).withColumn("step", step)


def collect_batches(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Return one row per shard and step, with ``features`` and ``targets`` ordered by position."""
    batch_rows = sort_array(collect_list(struct("position", "features", "target")))
    return df.groupBy("shard", "step").agg(
        count("*").alias("n_rows"),
        min_by(column(key), "position").alias(f"first_{key}"),
        max_by(column(key), "position").alias(f"last_{key}"),
        batch_rows["features"].alias("features"),
        batch_rows["target"].alias("targets"),
    )
