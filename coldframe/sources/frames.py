"""Helpers for creating Spark DataFrames from in-memory data."""

from collections.abc import Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_pandas(
    spark: SparkSession,
    data: pd.DataFrame | Mapping[str, Sequence],
    index_col: str | None = None,
) -> DataFrame:
    """Create a DataFrame from a pandas DataFrame or a mapping of columns, inferring the schema.

    Integers become ``bigint``, categoricals are decoded, and missing values become null. Naive
    timestamps are treated as UTC, so the result does not depend on the local time zone. Spark rows
    are unordered, so set ``index_col`` to keep the pandas index as a join key.
    """
    if index_col:
        data = pd.DataFrame(data).reset_index(names=index_col)
    if isinstance(data, pd.DataFrame):
        table = pa.Table.from_pandas(data, preserve_index=False)
    else:
        table = pa.table(dict(data))
    schema = pa.schema(
        (field.name, _normalize_arrow_type(field.type)) for field in table.schema
    )
    return spark.createDataFrame(table.cast(schema))


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _normalize_arrow_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(arrow_type):
        return _normalize_arrow_type(arrow_type.value_type)
    if pa.types.is_integer(arrow_type):
        return pa.int64()
    if pa.types.is_timestamp(arrow_type):
        return pa.timestamp("us", "UTC")
    return pa.string() if pa.types.is_null(arrow_type) else arrow_type
