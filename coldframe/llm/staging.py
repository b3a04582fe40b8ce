"""Materialize intermediate tables in shared storage to truncate the lineage of long jobs."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from coldframe.session import changed_settings, materialize, temporary_table

_WRITE_CONF = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Stage = Callable[[DataFrame], DataFrame]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table in shared storage so that it survives executor loss."""
    with changed_settings(df.sparkSession, _WRITE_CONF):
        return materialize(df, purpose)


@contextmanager
def staging(purpose: str) -> Iterator[Stage]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            with changed_settings(df.sparkSession, _WRITE_CONF):
                return stack.enter_context(temporary_table(df, purpose))

        yield stage
