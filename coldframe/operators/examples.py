"""Build training examples with a float32 ``features`` vector and a ``bigint`` ``target`` label."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from coldframe.functions.columns import all_finite, quote_identifier
from coldframe.model.classifier import Classifier, ModelError
from coldframe.operators.cleaning import union_by_name
from coldframe.schema import feature_columns


def feature_vector(features: Sequence[str]) -> Column:
    """The columns as one unscaled ``array<float>``, in which a null keeps its place as NaN."""
    feature_exprs = (
        f"coalesce(float({quote_identifier(name)}), float('NaN'))" for name in features
    )
    return expr(f"array({', '.join(feature_exprs)})")


def assemble_examples(
    df: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Build one example per row with a non-null target, preserving non-feature columns."""
    features = features or feature_columns(df)
    example_cols = {
        "_features": feature_vector(features),
        "target": col("target").cast("bigint"),
    }
    examples_df = (
        df.where(isnotnull("target")).withColumns(example_cols).drop(*features)
    )
    return examples_df.withColumnRenamed("_features", "features")


def get_input_columns(df: DataFrame, model: Classifier) -> tuple[str, ...]:
    """Return the model's input columns in order. Fails if ``df`` is incompatible with the model."""
    features = model.features or feature_columns(df)
    model.require_fit(features)
    if missing_cols := [name for name in features if name not in df.columns]:
        raise ModelError(
            f"model {model.name!r} needs the columns {missing_cols}, which the table lacks"
        )
    return features


def is_usable(features: Sequence[str], n_classes: int) -> Column:
    """Check that a row has finite features and a known class, as training and evaluation require."""
    return all_finite(features) & col("target").between(0, n_classes - 1)


def filter_usable_rows(df: DataFrame, model: Classifier) -> DataFrame:
    """Return the rows that can be used to train or evaluate the model."""
    return df.where(is_usable(get_input_columns(df, model), model.n_classes))


def to_usable_examples(df: DataFrame, model: Classifier) -> DataFrame:
    """Convert the rows that are usable for the model into examples."""
    return assemble_examples(
        filter_usable_rows(df, model), get_input_columns(df, model)
    )


def to_matrix(vectors: pa.ListArray, n_features: int) -> np.ndarray:
    """Return a ``(features, rows)`` view of fixed-length vectors, skipping null vectors."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T


def stack_examples(
    inputs: np.ndarray, targets: np.ndarray, row_indices: np.ndarray
) -> tuple:
    """Gather inputs ``(groups, features, rows)`` and targets ``(groups, rows)`` by row index."""
    return inputs[:, row_indices].swapaxes(0, 1), targets[row_indices]


def get_dataset_shapes(
    spark: SparkSession, datasets: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return ``(dataset, n_rows, n_features)`` to size a training run. None marks a missing dataset."""

    def get_shape(name: str, df: DataFrame | None) -> DataFrame:
        n_features = None if df is None else len(feature_columns(df))
        return (spark.range(0) if df is None else df).select(
            lit(name).alias("dataset"),
            count("*").alias("n_rows"),
            lit(n_features).cast("int").alias("n_features"),
        )

    return union_by_name(*(get_shape(name, df) for name, df in datasets.items()))
