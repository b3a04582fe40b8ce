"""Join a stream of measurements to a stream of labels that arrive hours or days later.

Uses Spark's stream-stream join, which buffers rows in the on-disk state store. Without a
watermark, they are retained indefinitely. Each micro-batch looks up only the ids it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from coldframe.functions.columns import column
from coldframe.functions.periods import SECONDS_PER_HOUR
from coldframe.operators.joins import find_hot_keys, null_safe_isin
from coldframe.schema import LABEL_SCHEMA, MEASUREMENT_SCHEMA
from coldframe.session import get_shuffle_partitions
from coldframe.sources.dataset import Dataset
from coldframe.sources.files import RecordLog
from coldframe.streaming.runner import StreamRunner


def pair_arrivals(
    spark: SparkSession,
    measurements: str,
    labels: str,
    output: str,
    runner: StreamRunner,
    within_hours: int = 168,
    max_lateness: str | None = None,
    schema: str = MEASUREMENT_SCHEMA,
    hot_ids: tuple[int, ...] = (),
) -> StreamingQuery:
    """Append each measurement once per label assigned up to ``within_hours`` after it.

    Either side may arrive first, and arbitrarily late unless ``max_lateness`` (e.g. "10 days") is
    set. Rows with a null timestamp are never joined. Hot keys detected or listed in ``hot_ids``
    when the stream first starts are salted to spread their labels across all tasks.
    """
    measurements_df = runner.read_parquet(spark, measurements, schema).where(
        isnotnull("measured_at")
    )
    labels_df = runner.read_parquet(spark, labels, LABEL_SCHEMA).where(
        isnotnull("labelled_at")
    )
    output_columns = [
        *measurements_df.drop("measured_at").columns,
        "target",
        "measured_at",
        "labelled_at",
    ]

    # Salt each label by its row index in the source file, and replicate measurements per salt.
    salt_config = _get_or_create_salt_config(spark, labels, runner, hot_ids)
    n_salts = when(
        null_safe_isin("row_id", salt_config["hot_ids"]), salt_config["n_salts"]
    ).otherwise(1)
    left_df = measurements_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    salt = (col("_metadata.row_index") % n_salts).cast("int").alias("_label_salt")
    right_df = labels_df.select(
        col("row_id").alias("_label_id"), salt, "target", "labelled_at"
    )
    if max_lateness is not None:
        left_df = left_df.withWatermark("measured_at", max_lateness)
        right_df = right_df.withWatermark("labelled_at", max_lateness)
    joined_df = _join_within_window(left_df, right_df, within_hours).select(
        *map(column, output_columns)
    )
    return runner.append_to_dataset(joined_df, Dataset(spark, output))


def _get_or_create_salt_config(
    spark: SparkSession, labels: str, runner: StreamRunner, hot_ids: tuple
) -> dict:
    """Return the hot ids and salt count, fixed at first start because join state depends on them."""
    config_log = RecordLog(spark, f"{runner.checkpoint}/layout")
    if not config_log.latest():
        reader = spark.read.schema(LABEL_SCHEMA)
        labels_df = reader.parquet(
            labels, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        hot_keys = [*hot_ids, *find_hot_keys(labels_df, "row_id")]
        config_log.append(
            {"hot_ids": hot_keys, "n_salts": 4 * get_shuffle_partitions(spark)}
        )
    return config_log.latest()


def _join_within_window(
    measurements_df: DataFrame, labels_df: DataFrame, within_hours: int
) -> DataFrame:
    # The time range in the join condition lets a watermark evict state. It is padded by an hour
    # because Spark adds intervals in the session time zone, where a DST change can shorten them.
    upper_bound = f"measured_at + INTERVAL {within_hours + 1} HOURS"
    keys_match = "row_id = _label_id AND _salt = _label_salt"
    join_condition = expr(
        f"{keys_match} AND labelled_at >= measured_at AND labelled_at <= {upper_bound}"
    )
    delay_us = unix_micros("labelled_at") - unix_micros("measured_at")
    return measurements_df.join(labels_df, join_condition).where(
        delay_us <= within_hours * SECONDS_PER_HOUR * 10**6
    )
