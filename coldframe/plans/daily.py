"""The daily pipeline: check for new data, process, train, validate and deploy."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from coldframe.jobs import monitoring, training
from coldframe.model.classifier import Classifier
from coldframe.operators.averaging import Schedule
from coldframe.operators.changes import has_same_rows, has_unseen_ids
from coldframe.operators.cleaning import clean_staged
from coldframe.operators.evaluation import version_metrics
from coldframe.operators.examples import filter_usable_rows
from coldframe.operators.gate import Thresholds, validate_versions
from coldframe.plans.stages import PipelineRun
from coldframe.schema import FLOWER_CLASSES
from coldframe.sources.dataset import Dataset
from coldframe.sources.frames import from_rows
from coldframe.sources.model_store import ModelAddress, ModelStore
from coldframe.sources.releases import ReleaseStore
from coldframe.sources.tables import Source, read_table, read_table_if_present


@dataclass(frozen=True)
class RetrainingResult:
    """The model version trained by a run, its accuracy, and whether it was deployed.

    ``previous_version`` is the prior deployment. ``alert`` flags a large accuracy regression.
    """

    model: ModelAddress
    accuracy: float | None
    deployed: bool
    alert: bool
    previous_version: int | None


def run_daily(
    spark: SparkSession,
    staging: Source,
    lake: str,
    holdout: Source,
    output: ModelAddress,
    releases: str,
    run: PipelineRun,
    seen: Source | None = None,
    drift_reports: str | None = None,
    classes: tuple[str, ...] = FLOWER_CLASSES,
    schedule: Schedule = Schedule(),
    min_accuracy: float = Thresholds.min_accuracy,
    max_drop: float | None = None,
    warm_start: bool = False,
    on_any_change: bool = False,
) -> RetrainingResult | None:
    """Rebuild the lake from the staging table, train a new version, and deploy it if it is valid.

    Skips the run and returns None if every complete staged row's ID is already in ``seen`` (the
    lake by default), or, with ``on_any_change``, only if the rows are identical. If
    ``drift_reports`` is set, a drift report comparing the staged rows with ``seen`` and its alerts
    are written to that directory first. The version number is recorded before training, so a
    restart does not create a duplicate version.

    With ``warm_start``, training starts from the deployed weights, if any, and the run returns
    None if the lake has no usable rows for that model. With ``max_drop``, a version whose accuracy
    is more than ``max_drop`` below the deployed model's triggers an alert and is not deployed.
    """
    staged_df = read_table(spark, staging)
    seen_df = read_table_if_present(spark, lake if seen is None else seen)
    dataset = Dataset(spark, lake)
    release_store = ReleaseStore(spark, releases)
    cleaned_df = clean_staged(staged_df)
    deployed_model = release_store.deployment(output.name)
    initial_model = deployed_model if warm_start else None

    def has_new_data() -> bool:
        if seen_df is None:
            return not cleaned_df.isEmpty()
        if on_any_change:
            return not has_same_rows(cleaned_df, seen_df)
        return has_unseen_ids(cleaned_df, seen_df)

    def report_drift() -> None:
        output_paths = f"{drift_reports}/report", f"{drift_reports}/alerts"
        monitoring.report_drift(spark, seen_df, staged_df, *output_paths)

    def get_next_version() -> int:
        return (
            output.version
            or ModelStore(spark, output.store).newest_version(output.name) + 1
        )

    def train() -> None:
        training.train(
            spark, dataset.read(), model_address, initial_model, classes, schedule
        )

    def validate() -> dict:
        baseline = None if max_drop is None else deployed_model
        thresholds = Thresholds(min_accuracy, max_drop or 0.0)
        evaluation = _evaluate_candidate(
            read_table(spark, holdout),
            model_address.load(spark),
            baseline,
            thresholds,
            release_store,
        )
        return evaluation | {
            "previous_version": deployed_model and deployed_model.version
        }

    if not run.stage(spark, "check", has_new_data):
        return None
    if drift_reports and seen_df is not None:
        run.stage(spark, "drift", report_drift)
    run.stage(spark, "process", lambda: dataset.replace(cleaned_df))
    if initial_model and filter_usable_rows(dataset.read(), initial_model).isEmpty():
        return None
    model_address = output.at(run.stage(spark, "version", get_next_version))
    run.stage(spark, "train", train)
    result = RetrainingResult(model_address, **run.stage(spark, "validate", validate))
    if result.deployed:
        run.stage(
            spark, "deploy", lambda: release_store.deploy(model_address.load(spark))
        )
    return result


def _evaluate_candidate(
    holdout_df: DataFrame,
    candidate: Classifier,
    baseline: Classifier | None,
    thresholds: Thresholds,
    release_store: ReleaseStore,
) -> dict:
    """Evaluate the candidate against any baseline on the same rows; record metrics and alerts."""
    models = (
        [replace(baseline, version=candidate.version - 1), candidate]
        if baseline
        else [candidate]
    )
    validated_df = validate_versions(version_metrics(holdout_df, models), thresholds)
    metrics = validated_df.where(
        validated_df.model_version == candidate.version
    ).first()
    metrics_df = from_rows(holdout_df.sparkSession, [metrics], validated_df.schema)
    release_store.record_metrics(metrics_df)
    if metrics.alert:
        release_store.record_alerts(metrics_df)
    return {
        "accuracy": metrics.accuracy,
        "deployed": metrics.valid,
        "alert": metrics.alert,
    }
