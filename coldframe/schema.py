"""Column conventions shared by all jobs, and the schemas of the flower tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

# ID and label columns, which are never used as features.
NON_FEATURE_COLUMNS = ("row_id", "source_id", "target")

# Sentinel label code for unlabelled rows.
MISSING_LABEL = -1

FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

# Class names, indexed by label code.
FLOWER_CLASSES = ("setosa", "versicolor", "virginica")

_BASE_SCHEMA = "row_id bigint, source_id bigint, " + ", ".join(
    f"{f} double" for f in FLOWER_FEATURES
)

MEASUREMENT_SCHEMA = f"{_BASE_SCHEMA}, measured_at timestamp"
LABEL_SCHEMA = "row_id bigint, target bigint, labelled_at timestamp"
LAKE_SCHEMA = f"{_BASE_SCHEMA}, target bigint"
STAGED_SCHEMA = f"{LAKE_SCHEMA}, ingested_at timestamp"
SOURCE_SCHEMA = "source_id bigint, source_name string, processed_until timestamp"
REQUEST_SCHEMA = (
    "request_id bigint, source_id bigint, model_version bigint, received_at timestamp, "
    "payload string"
)


def feature_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the numeric and boolean column names in schema order, excluding IDs and target."""
    return tuple(
        field.name
        for field in df.schema
        if field.name not in NON_FEATURE_COLUMNS
        and isinstance(field.dataType, NumericType | BooleanType)
    )
