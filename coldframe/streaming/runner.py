"""File sources, sinks, triggers and checkpointing for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from coldframe.session import changed_settings
from coldframe.sources.dataset import Dataset
from coldframe.sources.files import list_dir, read_json

# By default, Spark ignores files last modified more than a week before the newest one.
MAX_FILE_AGE = "36500d"

# Metadata log of Spark's file sink. Spark reads only the files listed in it.
SINK_METADATA_DIR = "_spark_metadata"

_STATE_STORE = "spark.sql.streaming.stateStore"

# Keep state on disk instead of the heap, and upload only a changelog per micro-batch. Values set
# explicitly on the session take precedence.
STATE_STORE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Both sides of a join share one state store per task, instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a stream on the trigger interval ``every`` (e.g. "1 minute"), or else as ``availableNow``.

    A backlog is processed in micro-batches of at most ``max_batch_bytes`` of input. State is split
    into ``state_partitions`` (default: the session's shuffle partitions), fixed per checkpoint.
    """

    checkpoint: str
    every: str | None = None
    max_batch_bytes: int | None = 64 * 2**30
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that discovers new files recursively."""
        limit_options = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        return spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE, **limit_options
        )

    def read_parquet(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        """Read the Parquet files under ``folder`` as a stream with the given schema."""
        return (
            self.reader(spark)
            .schema(schema)
            .parquet(folder, pathGlobFilter="*.parquet")
        )

    def append_to(self, df: DataFrame, folder: str) -> StreamingQuery:
        """Append the stream exactly once to a Parquet directory that has no other writers."""
        entries = list_dir(df.sparkSession, folder)
        if entries and SINK_METADATA_DIR not in entries:
            raise FileExistsError(
                f"{folder} holds {entries[0]}, which the stream's log would hide"
            )
        return self._start(df, df.writeStream.format("parquet").option("path", folder))

    def append_to_dataset(self, df: DataFrame, dataset: Dataset) -> StreamingQuery:
        """Append the stream exactly once to a dataset that batch jobs may also modify."""
        return self.for_each_batch(df, partial(self.append_batch, dataset=dataset))

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` per micro-batch. A restart may replay the last one."""
        return self._start(df, df.writeStream.foreachBatch(handler))

    def append_batch(
        self, batch_df: DataFrame, batch_id: int, dataset: Dataset
    ) -> None:
        """Append a micro-batch to a dataset unless it has already been committed.

        The batch id is committed together with the rows, which gives exactly-once semantics.
        """
        snapshot = dataset.snapshot()
        query_id = self.stream_id(dataset.spark)
        if snapshot.notes.get(query_id, -1) < batch_id:
            dataset.append(batch_df, snapshot, **{query_id: batch_id})
        else:
            # A stateful query commits its state only when the micro-batch is computed.
            batch_df.write.save(format="noop", mode="append")

    def stream_id(self, spark: SparkSession) -> str:
        """Return the started query's Spark-assigned id, stable for the checkpoint's lifetime."""
        return read_json(spark, f"{self.checkpoint}/metadata")["id"]

    def keep_report(
        self,
        totals_df: DataFrame,
        build_report: Callable[[DataFrame], DataFrame],
        path: str,
    ) -> StreamingQuery:
        """Rebuild the report dataset at ``path`` from a small running aggregate on each batch."""
        dataset = Dataset(totals_df.sparkSession, path)
        writer = totals_df.writeStream.outputMode("complete")
        return self._start(
            totals_df,
            writer.foreachBatch(lambda df, _: dataset.replace(build_report(df))),
        )

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        session_conf = df.sparkSession.conf.getAll
        settings = {
            key: session_conf.get(key, value) for key, value in STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the settings when it starts, so the session's can be restored immediately.
        with changed_settings(df.sparkSession, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
