"""A versioned model store backed by a Parquet table, with one single-row partition per version."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, desc, expr, format_string, lit

from coldframe.model.classifier import N_LAYERS, Classifier, ModelError
from coldframe.schema import FLOWER_CLASSES
from coldframe.session import materialize
from coldframe.sources.frames import from_rows
from coldframe.sources.parquet import read_partitions, overwrite_partitions

MODEL_KEY = ("model_name", "model_version")
LAYERS = range(1, N_LAYERS + 1)
WEIGHT_TYPES = {
    f"{prefix}{layer}": data_type
    for layer in LAYERS
    for prefix, data_type in (("w", "array<array<double>>"), ("b", "array<double>"))
}
# Optional metadata columns. Weights-only tables written by other tools may omit them.
DETAIL_TYPES = {
    "created_at": "timestamp",
    "features": "array<string>",
    "classes": "array<string>",
    "origin": "string",
}
COLUMN_TYPES = {
    "model_name": "string",
    "model_version": "bigint",
    **WEIGHT_TYPES,
    **DETAIL_TYPES,
}
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())

# Default class names for models stored without any. Unlisted models fall back to class indices.
KNOWN_CLASSES = {"flower": FLOWER_CLASSES}

# Loaded models are shipped to every task, so versions are loaded in batches of up to 256 MiB.
MAX_LOADED_PARAMETERS = 2**25
ALL_VERSIONS = range(-(2**63), 2**63)


class ModelStore:
    """The model store at ``path``, created on the first save."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str | None = None, version: int | None = None) -> DataFrame:
        """Return the model table, optionally filtered by name and version."""
        df = read_partitions(self.spark, self.path, SCHEMA, MODEL_KEY)
        for key, value in zip(MODEL_KEY, (name, version)):
            df = df if value is None else df.where(col(key) == value)
        return df

    def newest_version(self, name: str, origin: str | None = None) -> int:
        """Return the highest version, optionally filtered by ``origin`` prefix, or 0 if none."""
        df = self.table(name)
        df = df if origin is None else df.where(col("origin").startswith(origin))
        return df.agg(F.max("model_version")).first()[0] or 0

    def load(self, name: str, version: int | None = None) -> Classifier:
        """Load a model version, by default the latest."""
        result = (
            self.table(name, version).orderBy(desc("model_version")).limit(1).toArrow()
        )
        if not result.num_rows:
            requested = "any version" if version is None else f"version {version}"
            raise ModelError(f"{self.path} does not hold {requested} of model {name!r}")
        return _from_record(result.to_pylist()[0])

    def load_versions(self, name: str, versions: range) -> list[Classifier]:
        """Load a range of versions, such as one from :meth:`version_groups`, in ascending order."""
        models = map(_from_record, self._within(name, versions).toArrow().to_pylist())
        return sorted(models, key=lambda model: model.version)

    def version_groups(self, name: str, versions: range = ALL_VERSIONS) -> list[range]:
        """Split a version range into batches that are small enough to load at once."""
        size_sql = " + ".join(
            f"size(flatten(w{layer})) + size(b{layer})" for layer in LAYERS
        )
        sizes = sorted(
            self._within(name, versions).selectExpr("model_version", size_sql).collect()
        )
        if not sizes:
            raise ModelError(
                f"{self.path} does not hold such versions of model {name!r}"
            )
        starts, n_loaded = [versions.start], 0
        for version, n_parameters in sizes:
            if n_loaded and n_loaded + n_parameters > MAX_LOADED_PARAMETERS:
                starts.append(version)
                n_loaded = 0
            n_loaded += n_parameters
        return [range(*bounds) for bounds in pairwise([*starts, versions.stop])]

    def creation_times(self, name: str) -> list[tuple[datetime, int]]:
        """Return a ``(created_at, version)`` pair for each version of a model."""
        times = self.table(name).select("created_at", "model_version").toArrow()
        return list(zip(*times.to_pydict().values()))

    def save(
        self, name: str, models: Sequence[Classifier], first_version: int | None = None
    ) -> int:
        """Save models as consecutive versions, by default new ones, and return the last version."""
        if first_version is None:
            first_version = self.newest_version(name) + 1
        now = datetime.now(UTC)
        records = [
            _to_record(replace(model, name=name, version=version, created_at=now))
            for version, model in enumerate(models, first_version)
        ]
        if records:
            overwrite_partitions(
                from_rows(self.spark, records, SCHEMA), self.path, MODEL_KEY
            )
        return first_version + len(records) - 1

    def save_table(self, models: DataFrame) -> None:
        """Upsert a DataFrame of models by name and version.

        If any model has incompatible layer shapes, the write fails and the store is unchanged.
        """
        missing_cols = {
            name: lit(None) for name in DETAIL_TYPES if name not in models.columns
        }
        error = format_string(
            "the layers of %s version %s do not fit together", *MODEL_KEY
        )
        validated_df = (
            models.withColumns(missing_cols)
            .where(assert_true(expr(_valid_layer_shapes_sql()), error).isNull())
            .selectExpr(
                *(f"CAST({name} AS {dtype})" for name, dtype in COLUMN_TYPES.items())
            )
        )
        overwrite_partitions(validated_df, self.path, MODEL_KEY)

    def _within(self, name: str, versions: range) -> DataFrame:
        return self.table(name).where(
            col("model_version").between(versions[0], versions[-1])
        )


@dataclass(frozen=True)
class ModelAddress:
    """A reference to a stored model. Without a version, it loads the latest and saves a new one."""

    store: str
    name: str
    version: int | None = None

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse ``STORE#NAME`` or ``STORE#NAME@VERSION``."""
        match = re.fullmatch(r"(.+)#([^#@]+)(?:@(\d+))?", text)
        if not match:
            raise ValueError(f"expected STORE#NAME or STORE#NAME@VERSION, not {text!r}")
        store, name, version = match.groups()
        return cls(store, name, int(version) if version else None)

    def load(self, spark: SparkSession) -> Classifier:
        return ModelStore(spark, self.store).load(self.name, self.version)

    def over_history(
        self,
        spark: SparkSession,
        report: Callable[[list[Classifier], range], DataFrame],
    ) -> DataFrame:
        """Run ``report`` on this and later versions (all if unset) and union the results.

        ``report`` receives a batch of loaded models and the version range it covers. A long history
        takes several batches, and each result is materialized before the next batch is loaded.
        """
        store = ModelStore(spark, self.store)
        versions = (
            ALL_VERSIONS
            if self.version is None
            else range(self.version, ALL_VERSIONS.stop)
        )
        batches = store.version_groups(self.name, versions)
        reports = (
            report(store.load_versions(self.name, batch), batch) for batch in batches
        )
        if len(batches) > 1:
            reports = (materialize(df, "versions") for df in reports)
        return reduce(DataFrame.union, reports)

    def save(self, spark: SparkSession, *models: Classifier) -> Self:
        """Save models as consecutive versions and return the address of the last one."""
        return self.at(
            ModelStore(spark, self.store).save(self.name, models, self.version)
        )

    def at(self, version: int | None) -> Self:
        """Return the address of another version of the same model."""
        return replace(self, version=version)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the stored weights as ``(layer, unit, input_index, weight)`` rows."""
        store = ModelStore(spark, self.store)
        version = (
            store.newest_version(self.name) if self.version is None else self.version
        )
        return explode_parameters(store.table(self.name, version)).drop(*MODEL_KEY)


Model = ModelAddress | Classifier


def load_model(spark: SparkSession, model: Model) -> Classifier:
    """Load a model from its address, or return it unchanged if it is already loaded."""
    return model.load(spark) if isinstance(model, ModelAddress) else model


def explode_parameters(models: DataFrame) -> DataFrame:
    """Explode models into one row per parameter, with ``input_index`` -1 for a unit's bias."""
    stack_args = ", ".join(f"{layer}, w{layer}, b{layer}" for layer in LAYERS)
    return (
        models.selectExpr(
            *MODEL_KEY, f"stack({N_LAYERS}, {stack_args}) AS (layer, w, b)"
        )
        .selectExpr("*", "posexplode(w) AS (unit, weights)")
        .selectExpr(
            "*", "posexplode(array_prepend(weights, b[unit])) AS (place, weight)"
        )
        .selectExpr(*MODEL_KEY, "layer", "unit", "place - 1 AS input_index", "weight")
    )


def _valid_layer_shapes_sql() -> str:
    input_widths = ["size(get(w1, 0))", *(f"size(b{layer})" for layer in LAYERS)]
    return " AND ".join(
        f"{width} > 0 AND size(b{layer}) > 0 AND size(w{layer}) = size(b{layer}) "
        f"AND forall(w{layer}, unit -> size(unit) = {width})"
        for layer, width in zip(LAYERS, input_widths)
    )


def _to_record(model: Classifier) -> tuple:
    weights = (
        part.tolist() for layer in model.layers for part in (layer[:, 1:], layer[:, 0])
    )
    return (
        model.name,
        model.version,
        *weights,
        *(getattr(model, name) for name in DETAIL_TYPES),
    )


def _from_record(record: dict) -> Classifier:
    weights, biases = (
        [record[f"{prefix}{layer}"] for layer in LAYERS] for prefix in "wb"
    )
    class_indices = map(str, range(len(biases[-1])))
    return Classifier.from_layers(
        weights,
        biases,
        classes=tuple(
            record["classes"] or KNOWN_CLASSES.get(record["model_name"], class_indices)
        ),
        features=tuple(record["features"]) if record["features"] else None,
        origin=record["origin"],
        name=record["model_name"],
        version=record["model_version"],
        created_at=record["created_at"],
    )
