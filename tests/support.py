"""Shared test helpers."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coldframe.model.classifier import Classifier, init_parameters, standard_widths
from coldframe.schema import FLOWER_CLASSES, LAKE_SCHEMA
from coldframe.sources.frames import from_rows
from coldframe.sources.model_store import ALL_VERSIONS, ModelAddress, ModelStore


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_same_value, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def random_model(
    n_features=4, classes=FLOWER_CLASSES, seed=1, **model_kwargs
) -> Classifier:
    """Build a classifier with seeded random weights."""
    widths = standard_widths(n_features, len(classes))
    return Classifier(
        widths, 2 * init_parameters(widths, seed, 1)[0], classes, **model_kwargs
    )


def rule_based_model(shift: float = 0.0, **model_kwargs) -> Classifier:
    """Build a flower model that predicts the class ID nearest to the first feature + ``shift``."""
    widths = standard_widths(4, 3)
    weights = [np.eye(units, inputs) for inputs, units in zip(widths[:3], widths[1:4])]
    weights.append(np.outer(range(3), [1, 0, 0, 0]))
    biases = [np.zeros(units) for units in widths[1:4]]
    biases.append([class_id * shift - class_id**2 / 2 for class_id in range(3)])
    return Classifier.from_layers(
        weights, biases, classes=FLOWER_CLASSES, **model_kwargs
    )


def load_model_versions(spark, address: ModelAddress) -> list[Classifier]:
    """Load all stored versions of a model."""
    return ModelStore(spark, address.store).load_versions(address.name, ALL_VERSIONS)


def make_flower_rows(spark, targets, first_id: int = 0) -> DataFrame:
    """Build one lake row per target.

    The first feature equals the class ID, as ``rule_based_model`` expects.
    """
    indexed_targets = enumerate(targets, first_id)
    rows = [
        (row_id, 1, float(target), 3.0, 1.0 + 2 * target, 0.5, target)
        for row_id, target in indexed_targets
    ]
    return from_rows(spark, rows, LAKE_SCHEMA)


class Stop(Exception):
    """Raised to simulate a job being terminated externally."""


def fail_once(monkeypatch, target, name: str, after: bool = False) -> None:
    """Patch a function to raise ``Stop`` on its next call, either before or after it runs."""
    original = getattr(target, name)

    def failing_wrapper(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise Stop(name)

    monkeypatch.setattr(target, name, failing_wrapper)
