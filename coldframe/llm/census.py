"""Find the hashed keys in each shard that occur more than once across the corpus.

Deduplication generates several keys per sentence, most of them unique. Each shard therefore
pre-aggregates its key counts and shuffles them as arrays, one per key-range bucket. Each bucket
sums the counts and returns only repeated keys. Even a hot key has at most one entry per shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from coldframe.llm.arrays import from_list_array, run_bounds, to_list_array
from coldframe.llm.staging import stored
from coldframe.session import get_shuffle_partitions

KEY_COUNTS_SCHEMA = "bucket long, shard long, keys array<long>, counts array<int>"

# Smaller shards do not justify the overhead of a separate task.
_MIN_SHARD_BYTES = 1 << 15
_ROW_BYTES = 32


def group_into_shards(docs: DataFrame, shard_bytes: int) -> tuple[GroupedData, int]:
    """Return ``docs`` grouped into shards of up to about ``shard_bytes``, and the shard count.

    Id and text are hashed together to avoid skew from duplicate texts or duplicate ids. If copies
    of one row would fill a shard, all rows are instead sharded by a generated row id and
    materialized first. Query steps that use the same shards reuse a single shuffle of the texts.
    """
    row_hash = xxhash64("doc_id", "text")
    row_size = zeroifnull(octet_length("text")) + _ROW_BYTES
    sizes_df = docs.groupBy(row_hash).agg(
        F.sum(row_size).alias("together"), F.max(row_size).alias("once")
    )
    size_aggs = F.sum("together"), F.max(col("together") - col("once"))
    n_bytes, max_duplicate_bytes = sizes_df.agg(*map(zeroifnull, size_aggs)).first()
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_shards = max(
        math.ceil(n_bytes / shard_bytes),
        min(n_partitions, n_bytes // _MIN_SHARD_BYTES),
        1,
    )

    def assign_shards(hash_col: Column) -> DataFrame:
        return docs.withColumn("shard", pmod(hash_col, lit(n_shards)))

    if max_duplicate_bytes > shard_bytes:
        sharded_df = stored(
            assign_shards(xxhash64(monotonically_increasing_id())), "shards"
        )
    else:
        sharded_df = assign_shards(row_hash)
    return sharded_df.repartition(n_partitions, "shard").groupBy("shard"), n_shards


def count_shard_keys(
    shard: pa.Table, n_buckets: int, *keys_by_kind: np.ndarray
) -> pa.Table:
    """Count a shard's uniformly hashed keys per kind, returning ``KEY_COUNTS_SCHEMA`` rows."""
    keys, codes = np.unique(np.concatenate(keys_by_kind), return_inverse=True)
    codes = np.split(
        codes, np.cumsum([len(kind_keys) for kind_keys in keys_by_kind[:-1]], dtype=int)
    )
    counts = np.column_stack(
        [np.bincount(kind_codes, minlength=len(keys)) for kind_codes in codes]
    )
    buckets = ((keys >> 32) * n_buckets >> 32).view(np.int64)
    bounds = run_bounds(buckets)
    columns = {
        "bucket": buckets[bounds[:-1]],
        "shard": pa.repeat(shard["shard"][0], len(bounds) - 1),
        "keys": to_list_array(bounds, keys.view(np.int64)),
        "counts": to_list_array(
            len(keys_by_kind) * bounds, counts.astype(np.int32).ravel()
        ),
    }
    return pa.table(columns)


def find_repeated_keys(key_counts_df: DataFrame) -> GroupedData:
    """Return corpus-wide counts of repeated keys, grouped by shard.

    A key qualifies if it occurs at least twice in total and at least once as the first kind.
    """

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        offsets, keys = from_list_array(bucket["keys"])
        counts = from_list_array(bucket["counts"])[1].reshape(len(keys), -1)
        codes, _ = pd.factorize(keys)
        totals = np.column_stack(
            [np.bincount(codes, kind_counts) for kind_counts in counts.T]
        ).astype(np.int64)
        repeated_idx = np.flatnonzero(
            ((totals[:, 0] > 0) & (totals.sum(axis=1) > 1))[codes]
        )
        bounds = np.searchsorted(repeated_idx, offsets)
        columns = {
            "shard": bucket["shard"],
            "keys": to_list_array(bounds, keys[repeated_idx]),
            "totals": to_list_array(
                counts.shape[1] * bounds, totals[codes[repeated_idx]].ravel()
            ),
        }
        return pa.table(columns).filter(np.diff(bounds) > 0)

    schema = "shard long, keys array<long>, totals array<long>"
    return (
        key_counts_df.groupBy("bucket")
        .applyInArrow(aggregate_bucket, schema)
        .groupBy("shard")
    )


@dataclass(frozen=True)
class Totals:
    """Lookup table of one shard's results from :func:`find_repeated_keys`."""

    keys: pd.Index
    counts: np.ndarray

    @classmethod
    def of(cls, key_totals: pa.Table, n_kinds: int = 1) -> "Totals":
        """Index the totals by key."""
        counts = np.append(
            from_list_array(key_totals["totals"])[1], [0] * n_kinds
        ).reshape(-1, n_kinds)
        return cls(pd.Index(from_list_array(key_totals["keys"])[1]), counts)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Return one row of totals per kind, with 0 for keys that are not repeated."""
        return self.counts[self.keys.get_indexer(keys.view(np.int64))].T
