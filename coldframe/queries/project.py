"""Table readers, model addresses and output locations for the flower project's queries."""

from pyspark.sql import DataFrame, SparkSession

from coldframe import schema
from coldframe.session import new_scratch_path
from coldframe.sources.dataset import Dataset
from coldframe.sources.jdbc import CONF_PREFIX, SqlTable
from coldframe.sources.model_store import ModelAddress, ModelStore

FLOWER = "flower"

# Tables not listed here have their schema inferred from the Parquet files.
SCHEMAS = {
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "data_sources": schema.SOURCE_SCHEMA,
    "holdout_rows": schema.LAKE_SCHEMA,
    "lake_rows": schema.LAKE_SCHEMA,
    "measurements": schema.MEASUREMENT_SCHEMA,
    "row_targets": schema.LABEL_SCHEMA,
    "serving_requests": schema.REQUEST_SCHEMA,
    "staged_rows": schema.STAGED_SCHEMA,
}

# The Derby database bundled with Spark. It runs in the driver process and opens no port.
EMBEDDED_DATABASE = {"url": "jdbc:derby:memory:coldframe;create=true"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory, ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a project table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_csv_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines, skipping each file's header and any empty lines."""
    return table(spark, data_dir, "csv_lines").where("line_no > 1 AND line_text != ''")


def create_lake_copy(spark: SparkSession, data_dir: str) -> Dataset:
    """Create a scratch copy of the project's lake that jobs can safely modify."""
    lake = Dataset(spark, new_scratch_path(spark, "lake"))
    lake.replace(table(spark, data_dir, "lake_rows"))
    return lake


def stored_model_address(
    data_dir: str, version: int | None = None, name: str = FLOWER
) -> ModelAddress:
    """Return the address of a model in the project's ``model_store`` table."""
    return ModelAddress(table_path(data_dir, "model_store"), name, version)


def new_model_address(
    spark: SparkSession, version: int = 1, name: str = FLOWER
) -> ModelAddress:
    """Return an output address for a query's model in a new scratch store."""
    return ModelAddress(new_scratch_path(spark, "models"), name, version)


def next_model_address(spark: SparkSession, data_dir: str) -> ModelAddress:
    """Return a scratch output address for the version after the latest flower model."""
    store = ModelStore(spark, table_path(data_dir, "model_store"))
    return new_model_address(spark, store.newest_version(FLOWER) + 1)


def sql_table(spark: SparkSession, name: str) -> SqlTable:
    """Return a table in the configured database, defaulting to embedded Derby in local mode."""
    if spark.conf.get(f"{CONF_PREFIX}url", None) is not None:
        return SqlTable.configured(spark, name)
    # Despite its name, "local-cluster[...]" runs each executor in a separate process.
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CONF_PREFIX}url to a database that all executors reach: "
            "they run in other processes and cannot see the embedded one"
        )
    return SqlTable(name, EMBEDDED_DATABASE)
