"""Training data preparation: label encoding, feature assembly, sharding and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldframe.functions.classes import class_name
from coldframe.operators import batching, examples, labels
from coldframe.queries.project import read_csv_data_lines, table, table_path
from coldframe.schema import FLOWER_CLASSES, feature_columns
from coldframe.session import new_scratch_path
from coldframe.sources import csv
from coldframe.sources.parquet import replace_parquet
from coldframe.sources.tables import read_table_if_present


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's row and feature counts. A missing dataset reports zero rows."""
    names = ("lake_rows", "holdout_rows", "wide_rows", "missing")
    datasets = {
        name: read_table_if_present(spark, table_path(data_dir, name)) for name in names
    }
    return examples.get_dataset_shapes(spark, datasets)


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV files' label dictionary, with each species' code and row count."""
    layout = csv.CsvLayout()
    valid_df = csv.accepted_rows(
        csv.validate_lines(read_csv_data_lines(spark, data_dir), layout), layout
    )
    dictionary_df = labels.build_dictionary(valid_df, layout.label)
    return replace_parquet(dictionary_df, new_scratch_path(spark, "dictionary"))


def encode_many_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order's customer key, a label whose cardinality grows with the data."""
    orders_df = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    return labels.encode_labels(orders_df, "o_custkey")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source label to its class name, or null if the code is unknown."""
    name_col = class_name(col("target"), FLOWER_CLASSES).alias("class_name")
    return table(spark, data_dir, "row_targets").select("row_id", "target", name_col)


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples from labelled lake rows, expanding float32 vectors to ``x0``, ``x1``, ..."""
    lake_df = table(spark, data_dir, "lake_rows")
    elements = (
        col("features")[i].alias(f"x{i}") for i in range(len(feature_columns(lake_df)))
    )
    return examples.assemble_examples(lake_df).select("row_id", *elements, "target")


def shard_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the lake rows deterministically and split them into equal shards for two workers."""
    sharded_df = batching.assign_shards(
        batching.shuffle_rows(table(spark, data_dir, "lake_rows"))
    )
    return sharded_df.select("position", "row_id", "shard", "padded")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's size and first and last row, for two workers and a batch size of 64."""
    lake_df = table(spark, data_dir, "lake_rows")
    vectors_df = lake_df.withColumn(
        "features", examples.feature_vector(feature_columns(lake_df))
    )
    batches_df = batching.collect_batches(
        batching.assign_steps(batching.shuffle_rows(vectors_df))
    )
    return batches_df.drop("features", "targets")
