"""A streaming job that incrementally trains a model as labelled files arrive."""

from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, regexp_replace
from pyspark.sql.streaming import StreamingQuery

from coldframe.operators import averaging
from coldframe.operators.averaging import Schedule
from coldframe.schema import LAKE_SCHEMA
from coldframe.sources.model_store import ModelAddress, ModelStore
from coldframe.streaming.runner import StreamRunner

# A delivery's effect on the model weights is proportional to its size.
DELIVERY_SCHEDULE = Schedule(learning_rate=0.003, epochs=10, averagings=2)


def train_on_arrivals(
    spark: SparkSession,
    landing: str,
    start: ModelAddress,
    models: str,
    runner: StreamRunner,
    schedule: Schedule = DELIVERY_SCHEDULE,
    schema: str = LAKE_SCHEMA,
) -> StreamingQuery:
    """Fine-tune the latest model on each delivery separately and save it as a new version.

    A delivery is the set of new files in one directory under ``landing``, regardless of size.
    Pending deliveries are processed in order of completion. Training resumes from the weights this
    stream last saved in ``models``, or from ``start`` on the first run. Each version's origin
    records its delivery, so no delivery is applied twice after a restart.
    """
    store = ModelStore(spark, models)

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = runner.stream_id(spark)
        resume_version = store.newest_version(start.name, origin=query_id)
        model = (
            store.load(start.name, resume_version)
            if resume_version
            else start.load(spark)
        )
        version = max(model.version, store.newest_version(start.name))
        deliveries = {
            f"{query_id}/{batch_id}/{folder}": paths
            for folder, paths in _group_files_by_folder(batch_df)
        }
        n_processed = (
            [*deliveries].index(model.origin) + 1 if model.origin in deliveries else 0
        )
        for origin in [*deliveries][n_processed:]:
            train_df = spark.read.schema(schema).parquet(
                *map(unquote, deliveries[origin])
            )
            model = replace(averaging.train(train_df, model, schedule), origin=origin)
            version = store.save(start.name, [model], version + 1)

    uncapped_runner = replace(runner, max_batch_bytes=None)
    incoming_df = uncapped_runner.read_parquet(spark, landing, schema)
    return uncapped_runner.for_each_batch(incoming_df.select("_metadata"), train_batch)


def _group_files_by_folder(batch_df: DataFrame) -> list[tuple[str, list[str]]]:
    """Return a batch's ``(folder, paths)`` pairs, ascending by latest file modification time."""
    files_df = batch_df.select(
        "_metadata.file_path", "_metadata.file_modification_time"
    ).distinct()
    folders_df = files_df.groupBy(
        regexp_replace("file_path", "/[^/]*$", "").alias("folder")
    ).agg(
        collect_list("file_path").alias("paths"),
        F.max("file_modification_time").alias("ready"),
    )
    return [
        row[:2]
        for row in sorted(folders_df.collect(), key=lambda row: (row.ready, row.folder))
    ]
