"""Pack examples into matrices and cache them for repeated training passes.

Each pass is one Spark job that sends the current weights to the executors and returns a model-sized
sum. Weights are never part of the cached plan, so lineage does not grow between passes, and blocks
on a lost executor are recomputed deterministically from the source.
"""

import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from coldframe.operators.tally import condense

BLOCK_SCHEMA = "batch bigint, n_rows bigint, inputs binary, targets binary"
SUM_SCHEMA = "batch bigint, total binary"

# Batch ID used when the examples are not split into batches.
WHOLE_DATASET = 0

# Tree aggregation fan-in: the maximum number of partial sums merged by one task or the driver.
FAN_IN = 256

# A block is (batch ID, inputs of shape (features, rows), targets).
Block = tuple[int, np.ndarray, np.ndarray]
Term = tuple[int, np.ndarray]


@dataclass(frozen=True)
class CachedBlocks:
    """A cached DataFrame of blocks, each holding rows from a single batch."""

    frame: DataFrame

    @cached_property
    def batch_sizes(self) -> dict[int, int]:
        """The row count of each batch, ordered by batch ID."""
        return dict(sorted(self.frame.groupBy("batch").agg(F.sum("n_rows")).collect()))

    @cached_property
    def n_tasks(self) -> int:
        """The number of tasks in a pass."""
        return self.frame.select("batch").rdd.getNumPartitions()

    def sum_per_batch(
        self,
        compute_terms: Callable[[Iterator[Block]], Iterable[Term]],
        batch_ids: Sequence[int] | None = None,
    ) -> dict[int, np.ndarray]:
        """Run one pass over all or selected batches, summing the ``(batch, array)`` terms by batch.

        ``compute_terms`` receives one partition's blocks, in the order of the examples.
        """
        if batch_ids is not None and not batch_ids:
            return {}

        def sum_partition(record_batches):
            blocks = (
                (batch, _decode(x), _decode(y))
                for batch, _, x, y in _iter_rows(record_batches)
            )
            return _to_record_batches(_sum_by_batch(compute_terms(blocks)))

        def merge_sums(record_batches):
            return _to_record_batches(
                _sum_by_batch(
                    (batch, _decode(total))
                    for batch, total in _iter_rows(record_batches)
                )
            )

        blocks_df = self.frame
        if batch_ids is not None and len(batch_ids) < len(self.batch_sizes):
            blocks_df = blocks_df.where(f"batch IN ({', '.join(map(str, batch_ids))})")
        partial_sums, n_partitions = (
            blocks_df.mapInArrow(sum_partition, SUM_SCHEMA),
            self.n_tasks,
        )
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
                merge_sums, SUM_SCHEMA
            )
        return _sum_by_batch(
            (batch, _decode(total)) for batch, total in partial_sums.collect()
        )


@contextmanager
def packed(
    examples: DataFrame, n_features: int, batch: Column | None = None
) -> Iterator[CachedBlocks]:
    """Cache examples as blocks in memory, spilling to disk if needed, and unpersist them on exit.

    ``batch`` gives each example's batch ID. Partitioning and row order are preserved.
    """

    def pack(inputs: np.ndarray, targets: np.ndarray, batch_ids: np.ndarray) -> dict:
        compact_targets = targets.astype(np.min_scalar_type(targets.max()))
        unique_ids, counts = np.unique(batch_ids, return_counts=True)
        return {
            "batch": unique_ids,
            "n_rows": counts,
            "inputs": [
                _encode(inputs[:, batch_ids == batch_id]) for batch_id in unique_ids
            ],
            "targets": [
                _encode(compact_targets[batch_ids == batch_id])
                for batch_id in unique_ids
            ],
        }

    batch_col = lit(WHOLE_DATASET) if batch is None else batch
    blocks_df = condense(examples, n_features, pack, BLOCK_SCHEMA, batch_col)
    blocks_df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield CachedBlocks(blocks_df)
    finally:
        blocks_df.unpersist()


def _sum_by_batch(terms: Iterable[Term]) -> dict[int, np.ndarray]:
    totals = defaultdict(float)
    for batch, term in terms:
        totals[batch] += term
    return dict(totals)


def _iter_rows(record_batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for record_batch in record_batches:
        for values in zip(*record_batch.columns):
            yield tuple(value.as_py() for value in values)


def _to_record_batches(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch, total in totals.items():
        yield pa.record_batch([[batch], [_encode(total)]], ["batch", "total"])


def _encode(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, np.ascontiguousarray(array))
    return buffer.getvalue()


def _decode(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))
