"""Jobs that evaluate stored models and select the version to deploy."""

from pyspark.sql import DataFrame, SparkSession

from coldframe.operators.evaluation import overall_accuracy, version_metrics
from coldframe.operators.gate import Thresholds, validate_versions
from coldframe.sources.frames import from_rows
from coldframe.sources.model_store import ModelAddress
from coldframe.sources.releases import ReleaseStore
from coldframe.sources.tables import Source, read_table


def validate(spark: SparkSession, holdout: Source, model: ModelAddress) -> DataFrame:
    """Report a stored model's accuracy. Fails if it is missing or its features do not match."""
    return overall_accuracy(read_table(spark, holdout), model.load(spark))


def history_metrics(
    spark: SparkSession, holdout: Source, model: ModelAddress
) -> DataFrame:
    """Compute metrics from the given model version onward, or for all versions if none is given."""
    holdout_df = read_table(spark, holdout)
    return model.over_history(
        spark, lambda versions, _: version_metrics(holdout_df, versions)
    )


def record_metrics(
    spark: SparkSession, holdout: Source, model: ModelAddress, releases: str
) -> DataFrame:
    """Evaluate one version, or all if unspecified, and upsert the results into the metrics table.

    Returns the full metrics table.
    """
    store = ReleaseStore(spark, releases)
    if model.version is None:
        store.record_metrics(history_metrics(spark, holdout, model))
    else:
        store.record_metrics(
            version_metrics(read_table(spark, holdout), [model.load(spark)])
        )
    return store.metrics()


def release(
    spark: SparkSession,
    holdout: Source,
    model: ModelAddress,
    releases: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Validate a model's versions, alert on regressions, and deploy the latest valid version.

    If ``model`` specifies a version, earlier ones are skipped. If no version is valid, the current
    deployment is unchanged. Returns the validation result for each version.
    """
    validation_df = validate_versions(
        history_metrics(spark, holdout, model), thresholds
    )
    rows = validation_df.collect()
    results_df = from_rows(spark, rows, validation_df.schema)

    store = ReleaseStore(spark, releases)
    store.record_alerts(results_df.where("alert"))
    if promoted_versions := [row.model_version for row in rows if row.promoted]:
        store.deploy(model.at(promoted_versions[0]).load(spark))
    return results_df.selectExpr(
        "model_version",
        "accuracy",
        "best_earlier",
        "alert",
        "valid",
        "promoted AS deployed",
    )


def deploy(spark: SparkSession, model: ModelAddress, releases: str) -> ModelAddress:
    """Deploy a stored version without validation, e.g. for a manual release or a rollback."""
    classifier = model.load(spark)
    ReleaseStore(spark, releases).deploy(classifier)
    return model.at(classifier.version)
