"""Spark session configuration and shared scratch storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coldframe.sources.files import create_session_temp_dir, working_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Rows per task above which it is worth using more partitions than cores.
ROWS_PER_FULL_TASK = 1_000_000

# These settings do not affect results, so every job also runs in a caller-provided session.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid generated methods that are too large to JIT-compile and would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every expression slows down the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default config, overridden by ``settings``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_conf = spark.conf.getAll
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Choose a partition count for caching a table, aiming for at least ``min_rows`` rows each.

    Spark does not coalesce small partitions in a cached plan, and each adds overhead to every scan.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_FULL_TASK
    )
    return max(
        1,
        min(
            target_partitions,
            get_shuffle_partitions(spark),
            math.ceil(n_rows / min_rows),
        ),
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    It may only be unset with a local master, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coldframe-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory so it survives executor loss.

    The table is removed when the application ends.
    """
    spark = rows.sparkSession
    return _write_and_reload(
        rows,
        f"{create_session_temp_dir(spark, get_checkpoint_dir(spark), purpose)}/rows",
    )


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the ``with`` block exits."""
    spark = rows.sparkSession
    with working_folder(spark, get_checkpoint_dir(spark), purpose) as path:
        yield _write_and_reload(rows, path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
