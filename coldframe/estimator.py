"""A ``pyspark.ml`` estimator wrapping the classifier for Spark ML pipelines and tuning."""

from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldframe.functions.columns import column
from coldframe.model.classifier import Classifier
from coldframe.operators.averaging import Schedule, train_from_scratch
from coldframe.operators.scoring import score_rows
from coldframe.schema import FLOWER_CLASSES, feature_columns
from coldframe.sources.model_store import ModelAddress


class DenseClassifierModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted model that adds ``logits``, ``class_name`` and a prediction using ``classifier``."""

    def __init__(self, classifier: Classifier | None = None):
        super().__init__()
        self.classifier = classifier

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = score_rows(dataset, self.classifier)
        evaluator_ready_df = scored_df.withColumn(
            "predicted", col("predicted").cast("double")
        )
        return evaluator_ready_df.withColumnRenamed(
            "predicted", self.getPredictionCol()
        )


class DenseClassifier(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that trains a new network on scalar numeric columns (all features by default).

    ``classes`` and all :class:`Schedule` fields are exposed as params for use in a parameter grid.
    """

    def __init__(self, **params):
        super().__init__()
        defaults = {"classes": FLOWER_CLASSES, **asdict(Schedule())}
        for name in defaults:
            setattr(self, name, Param(self, name, name.replace("_", " ")))
        self._setDefault(labelCol="target", inputCols=None, **defaults)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> DenseClassifierModel:
        schedule = Schedule(
            **{f.name: self.getOrDefault(f.name) for f in fields(Schedule)}
        )
        features = self.getInputCols() or feature_columns(
            dataset.drop(self.getLabelCol())
        )
        df = dataset.select(
            *map(column, features), column(self.getLabelCol()).alias("target")
        )
        classifier = train_from_scratch(
            df, self.getOrDefault("classes"), schedule, features
        )
        return DenseClassifierModel(classifier)._set(
            predictionCol=self.getPredictionCol()
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        _get_weights_address(path).save(self.sparkSession, self.instance.classifier)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> DenseClassifierModel:
        model = super().load(path)
        model.classifier = _get_weights_address(path).load(self.sparkSession)
        return model


def _get_weights_address(path: str) -> ModelAddress:
    return ModelAddress(f"{path}/weights", "classifier", 1)
