"""Release metadata for model versions: evaluation metrics, regression alerts and deployments."""

from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldframe.model.classifier import Classifier, ModelError
from coldframe.sources.files import RecordLog
from coldframe.sources.model_store import MODEL_KEY, ModelAddress
from coldframe.sources.parquet import read_partitions, overwrite_partitions

_KEY_SCHEMA = "model_name string, model_version bigint"
METRICS_SCHEMA = f"{_KEY_SCHEMA}, n_rows bigint, accuracy double, cross_entropy double"
ALERTS_SCHEMA = f"{_KEY_SCHEMA}, accuracy double, best_earlier double"


class ReleaseStore:
    """The store of release records at ``path``. Writes are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def metrics(self) -> DataFrame:
        """Return the latest evaluation metrics for each recorded model version."""
        return self._read("metrics", METRICS_SCHEMA)

    def accuracy_of(self, model: ModelAddress) -> float | None:
        """Return the recorded accuracy of a model version, or None if there is none."""
        predicate = (col("model_name") == model.name) & (
            col("model_version") == model.version
        )
        record = self.metrics().where(predicate).first()
        return record.accuracy if record else None

    def record_metrics(self, df: DataFrame) -> None:
        """Upsert evaluation metrics by model name and version."""
        self._upsert(
            "metrics", df.select(*MODEL_KEY, "n_rows", "accuracy", "cross_entropy")
        )

    def alerts(self) -> DataFrame:
        """Return one row for each version flagged as a regression from an earlier one."""
        return self._read("alerts", ALERTS_SCHEMA)

    def record_alerts(self, df: DataFrame) -> None:
        """Upsert alerts by model name and version."""
        self._upsert("alerts", df.select(*MODEL_KEY, "accuracy", "best_earlier"))

    def deploy(self, model: Classifier) -> None:
        """Deploy a stored model version for scoring jobs, keeping the deployment history.

        The record includes a copy of the weights, so overwriting the version in the model store
        later does not put an unvalidated model into production.
        """
        payload = {
            "version": model.version,
            "widths": list(model.widths),
            "parameters": model.parameters.tolist(),
            "classes": list(model.classes),
            "features": list(model.features or ()),
        }
        deployment_log = self._deployments(model.name)
        if (deployment_log.latest() or {}).get("model") != payload:
            deployment_log.append(
                {"deployed_at": datetime.now(UTC).isoformat(), "model": payload}
            )

    def deployment(self, name: str) -> Classifier | None:
        """Return the currently deployed model, or None if no version has been deployed."""
        record = self._deployments(name).latest()
        if record is None:
            return None
        payload = record["model"]
        return Classifier(
            tuple(payload["widths"]),
            np.array(payload["parameters"]),
            tuple(payload["classes"]),
            tuple(payload["features"]) or None,
            name=name,
            version=payload["version"],
        )

    def require_deployment(self, name: str) -> Classifier:
        """Return the currently deployed model, or raise ``ModelError`` if there is none."""
        model = self.deployment(name)
        if model is None:
            raise ModelError(f"{self.path} records no deployment of model {name!r}")
        return model

    def _deployments(self, name: str) -> RecordLog:
        return RecordLog(self.spark, f"{self.path}/deployments/{quote(name, safe='')}")

    def _upsert(self, table: str, df: DataFrame) -> None:
        overwrite_partitions(df, f"{self.path}/{table}", MODEL_KEY)

    def _read(self, table: str, schema: str) -> DataFrame:
        df = read_partitions(self.spark, f"{self.path}/{table}", schema, MODEL_KEY)
        return df.select(
            *MODEL_KEY, *(name for name in df.columns if name not in MODEL_KEY)
        )
