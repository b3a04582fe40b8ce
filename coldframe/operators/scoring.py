"""Model inference on DataFrames. Scoring is a shuffle-free projection and supports streaming."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from coldframe.functions.classes import argmax_class, class_name
from coldframe.functions.columns import all_finite, evaluate_once, quote_identifier
from coldframe.model.classifier import Classifier
from coldframe.operators.examples import feature_vector, get_input_columns, to_matrix

# Networks up to this size are inlined as SQL expressions. Above it, the generated method would
# exceed the JVM's 8,000-byte JIT limit, and matrix multiplication on Arrow batches is far faster.
# Each DataFrame column adds as much bytecode to that method as two parameters.
MAX_INLINED_PARAMETERS = 196


def score_rows(df: DataFrame, model: Classifier) -> DataFrame:
    """Add ``logits``, ``predicted`` and ``class_name``, null where a feature is not finite.

    Inputs are cast to float32, and all arithmetic is then done in double precision.
    """
    features = get_input_columns(df, model)
    if model.parameters.size + 2 * len(df.columns) <= MAX_INLINED_PARAMETERS:
        scored_df = _with_inlined_logits(df, model, features)
    else:
        scored_df = df.withColumn(
            "logits", _matrix_logits(feature_vector(features), model)
        )
    return _with_predictions(scored_df, model)


def score_vectors(df: DataFrame, model: Classifier, vector_col: str) -> DataFrame:
    """Score an array column like :func:`score_rows`. Vectors of the wrong length yield nulls."""
    logits = _matrix_logits(
        col(quote_identifier(vector_col)).cast("array<float>"), model
    )
    return _with_predictions(df.withColumn("logits", logits), model)


def _with_predictions(scored_df: DataFrame, model: Classifier) -> DataFrame:
    predicted_df = scored_df.withColumn("predicted", argmax_class(col("logits")))
    return predicted_df.withColumn(
        "class_name", class_name(col("predicted"), model.classes)
    )


def _with_inlined_logits(
    df: DataFrame, model: Classifier, features: Sequence[str]
) -> DataFrame:
    """Add ``logits`` using literal weights and one projection per layer, in one codegen stage."""
    # Coalesce nulls so the arithmetic needs no null checks. Those rows are masked at the end.
    exprs = [
        f"coalesce(double(float({quote_identifier(name)})), 0D)" for name in features
    ]
    temp_cols = []
    for depth, layer in enumerate(model.layers):
        input_cols = [f"_layer{depth}_{unit}" for unit in range(len(exprs))]
        activations = [f"greatest({expr}, 0D)" if depth else expr for expr in exprs]
        df = df.selectExpr("*", *map("{} AS {}".format, activations, input_cols))
        temp_cols += input_cols
        exprs = [
            " + ".join([*map("{!r}D * {}".format, weights, input_cols), f"{bias!r}D"])
            for bias, *weights in layer.tolist()
        ]
    logits = when(all_finite(features), F.expr(f"array({', '.join(exprs)})"))
    return df.withColumn("logits", evaluate_once(logits)).drop(*temp_cols)


def _matrix_logits(vector: Column, model: Classifier) -> Column:
    @arrow_udf("array<double>")
    def compute_logits(vectors: pa.Array) -> pa.Array:
        is_scorable = (
            pc.list_value_length(vectors).fill_null(0).to_numpy() == model.n_features
        )
        inputs = to_matrix(vectors.filter(is_scorable), model.n_features)
        is_finite = np.isfinite(inputs).all(axis=0)
        is_scorable[is_scorable] = is_finite
        flat_logits = model.logits(inputs[:, is_finite]).T.ravel()
        offsets = np.append(0, is_scorable.cumsum() * model.n_classes).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, flat_logits, mask=pa.array(~is_scorable)
        )

    return compute_logits(vector)
