"""Queries for evaluating stored models and selecting the version to release."""

from pyspark.sql import DataFrame, SparkSession

from coldframe.jobs import validation
from coldframe.model.classifier import Classifier
from coldframe.operators import evaluation
from coldframe.operators.cleaning import clean_staged, union_by_name
from coldframe.queries.project import stored_model_address, table
from coldframe.session import new_scratch_path
from coldframe.sources.releases import ReleaseStore

# Maps each model name to its holdout table.
HOLDOUTS = {"flower": "holdout_rows", "wide": "wide_holdout"}
SAMPLE_FRACTION = 0.1


def validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model version 1's holdout accuracy and the number of skipped rows."""
    holdout = table(spark, data_dir, "holdout_rows")
    return validation.validate(spark, holdout, stored_model_address(data_dir, 1))


def validate_deploy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release job and return each version's alert, validation and deployment status."""
    holdout = table(spark, data_dir, "holdout_rows")
    releases_path = new_scratch_path(spark, "releases")
    return validation.release(
        spark, holdout, stored_model_address(data_dir), releases_path
    )


def record_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record metrics for version 1 of each model, then for all versions, and return the table."""
    release_store = ReleaseStore(spark, new_scratch_path(spark, "releases"))
    eval_inputs = [
        (
            table(spark, data_dir, holdout_table),
            stored_model_address(data_dir, name=name),
        )
        for name, holdout_table in HOLDOUTS.items()
    ]
    v1_metrics = (
        evaluation.version_metrics(df, [address.at(1).load(spark)])
        for df, address in eval_inputs
    )
    release_store.record_metrics(union_by_name(*v1_metrics))
    all_metrics = (
        validation.history_metrics(spark, df, address) for df, address in eval_inputs
    )
    release_store.record_metrics(union_by_name(*all_metrics))
    return release_store.metrics()


def accuracy_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model version 1's per-class recall and precision on the cleaned staged rows."""
    cleaned_df = clean_staged(table(spark, data_dir, "staged_rows"))
    return evaluation.per_class_accuracy(
        cleaned_df, stored_model_address(data_dir, 1).load(spark)
    )


def accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute version 1's holdout accuracy per source and flag those below overall accuracy."""
    holdout = table(spark, data_dir, "holdout_rows")
    sources_df = table(spark, data_dir, "data_sources")
    return evaluation.per_source_accuracy(
        holdout, sources_df, stored_model_address(data_dir, 1).load(spark)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix on the holdout set."""
    holdout = table(spark, data_dir, "holdout_rows")
    address = stored_model_address(data_dir)
    return address.over_history(
        spark,
        lambda model_batch, _: evaluation.confusion_matrices(holdout, model_batch),
    )


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each version's corrected and regressed holdout predictions against its predecessor."""
    holdout = table(spark, data_dir, "holdout_rows")
    previous_models = []

    def compare_batch(model_batch: list[Classifier], _: range) -> DataFrame:
        models, previous_models[:] = previous_models + model_batch, model_batch[-1:]
        return evaluation.version_changes(holdout, models)

    return stored_model_address(data_dir).over_history(spark, compare_batch)


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-loss holdout rows per class for model version 1."""
    model = stored_model_address(data_dir, 1).load(spark)
    return evaluation.highest_losses(table(spark, data_dir, "holdout_rows"), model)


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's accuracy from the same 10% random sample of the staged rows."""
    sample_df = evaluation.sample_file_rows(
        table(spark, data_dir, "staged_rows"), SAMPLE_FRACTION
    )
    metrics_df = validation.history_metrics(
        spark, sample_df, stored_model_address(data_dir)
    )
    return metrics_df.selectExpr("model_version", "n_rows AS n_sampled", "accuracy")
