"""Queries for computing gradients, training models and persisting the results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from coldframe.jobs import training, validation
from coldframe.model.classifier import Classifier
from coldframe.operators import gradients
from coldframe.operators.averaging import SHORT_SCHEDULE, Schedule
from coldframe.operators.evaluation import classify_valid_rows
from coldframe.operators.gate import Thresholds
from coldframe.operators.scoring import score_rows
from coldframe.plans.daily import run_daily
from coldframe.plans.experiment import train_and_validate
from coldframe.plans.stages import PipelineRun
from coldframe.queries.project import (
    new_model_address,
    next_model_address,
    stored_model_address,
    table,
    table_path,
)
from coldframe.session import new_scratch_path
from coldframe.sources.frames import from_rows
from coldframe.sources.model_store import ModelStore, explode_parameters
from coldframe.sources.releases import ReleaseStore

WIDE_CLASSES = ("0", "1", "2", "3", "4")

# Start times of the second and third ingestion batches in the daily retraining replay.
DELIVERY_STARTS = (datetime(2025, 3, 28, tzinfo=UTC), datetime(2025, 4, 1, tzinfo=UTC))
RETRAINING_SCHEMA = (
    "run_no int, base_version bigint, model_version bigint, row_id bigint, target bigint, "
    "predicted_before bigint, predicted_after bigint, alert boolean, deployed boolean"
)


def dataset_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient of model version 1's mean loss over the whole lake."""
    model = stored_model_address(data_dir, 1).load(spark)
    return gradients.mean_gradient(table(spark, data_dir, "lake_rows"), model)


def step_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model version 1's loss and gradient norm per step (two workers, 64 rows each)."""
    model = stored_model_address(data_dir, 1).load(spark)
    return gradients.gradients_per_step(table(spark, data_dir, "lake_rows"), model)


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model on the lake for the full 100 epochs and return its saved weights."""
    trained_address = training.train(
        spark, table_path(data_dir, "lake_rows"), new_model_address(spark)
    )
    return trained_address.parameters(spark)


def train_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and reload a new model, then return its holdout predictions and accuracy."""
    lake = table(spark, data_dir, "lake_rows")
    holdout = table(spark, data_dir, "holdout_rows")
    output_address = new_model_address(spark)
    releases_path = new_scratch_path(spark, "releases")
    result = train_and_validate(
        spark, lake, holdout, output_address, releases_path, schedule=SHORT_SCHEDULE
    )
    return classify_valid_rows(holdout, result.model.load(spark)).select(
        "row_id",
        "target",
        "predicted",
        lit(result.accuracy).cast("double").alias("accuracy"),
    )


def train_wide_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network sized for the wide dataset and return its holdout predictions."""
    train_df = table(spark, data_dir, "wide_rows")
    output_address = new_model_address(spark, name="wide")
    trained_address = training.train(
        spark, train_df, output_address, classes=WIDE_CLASSES, schedule=SHORT_SCHEDULE
    )
    predictions_df = classify_valid_rows(
        table(spark, data_dir, "wide_holdout"), trained_address.load(spark)
    )
    return predictions_df.select("row_id", "target", "predicted")


def warm_start_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune version 1 on rows not yet in the lake and compare holdout predictions."""
    staged_df = table(spark, data_dir, "staged_rows")
    lake = table(spark, data_dir, "lake_rows")
    base_address = stored_model_address(data_dir, 1)
    output_address = next_model_address(spark, data_dir)
    trained_address = training.train_on_unseen(
        spark, staged_df, lake, output_address, base_address, SHORT_SCHEDULE
    )
    holdout = table(spark, data_dir, "holdout_rows")
    return _compare_predictions(
        holdout, base_address.load(spark), trained_address.load(spark)
    )


def sync_minibatch_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after training version 1 for two epochs of eight synchronous batches."""
    lake = table(spark, data_dir, "lake_rows")
    base_address = stored_model_address(data_dir, 1)
    return training.train_in_lockstep(
        spark, lake, new_model_address(spark), base_address
    ).parameters(spark)


def averaged_shard_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after training version 1 for three epochs on fixed shards.

    Weights are averaged across shards after each epoch.
    """
    lake = table(spark, data_dir, "lake_rows")
    base_address = stored_model_address(data_dir, 1)
    schedule = Schedule(epochs=3, averagings=3)
    trained_address = training.train_repeatably(
        spark, lake, new_model_address(spark), base_address, schedule
    )
    return trained_address.parameters(spark)


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss curve of ten full-batch epochs, resuming from a checkpoint after four."""
    lake = table(spark, data_dir, "lake_rows")
    base_address = stored_model_address(data_dir, 1)
    checkpoint_dir = new_scratch_path(spark, "epochs")
    training.train_resumably(spark, lake, checkpoint_dir, base_address, epochs=4)
    return training.train_resumably(
        spark, lake, checkpoint_dir, base_address, epochs=10
    )


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from version 1 with three learning rates and identify the best on the holdout set."""
    lake = table(spark, data_dir, "lake_rows")
    holdout = table(spark, data_dir, "holdout_rows")
    base_address = stored_model_address(data_dir, 1)
    return training.choose_learning_rate(
        spark, lake, holdout, new_model_address(spark), base_address
    )


def weekly_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining on each week's rows, starting from model version 1."""
    staged_df = table(spark, data_dir, "staged_rows")
    return training.retrain_weekly(
        spark, staged_df, new_model_address(spark), stored_model_address(data_dir, 1)
    )


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the new model version's holdout predictions.

    The result is empty if there is no new data.
    """
    output_dir = new_scratch_path(spark, "daily")
    holdout = table(spark, data_dir, "holdout_rows")
    result = run_daily(
        spark,
        staging=table(spark, data_dir, "staged_rows"),
        lake=f"{output_dir}/lake",
        holdout=holdout,
        output=next_model_address(spark, data_dir),
        releases=f"{output_dir}/releases",
        run=PipelineRun(f"{output_dir}/journal"),
        seen=table(spark, data_dir, "lake_rows"),
        schedule=SHORT_SCHEDULE,
    )
    if result is None:
        base_schema = (
            "row_id bigint, target bigint, model_version bigint, predicted bigint"
        )
        return from_rows(spark, [], f"{base_schema}, deployed boolean")
    return classify_valid_rows(holdout, result.model.load(spark)).select(
        "row_id",
        "target",
        lit(result.model.version).cast("bigint").alias("model_version"),
        "predicted",
        lit(result.deployed).alias("deployed"),
    )


def daily_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the deployed model in three daily runs, comparing holdout predictions for each.

    An accuracy regression raises an alert, and the next run starts from the last deployed version.
    """
    staged_df = table(spark, data_dir, "staged_rows")
    holdout = table(spark, data_dir, "holdout_rows")
    output_dir = new_scratch_path(spark, "retrain")
    output_address = next_model_address(spark, data_dir)
    lake_path = f"{output_dir}/lake"
    release_store = ReleaseStore(spark, f"{output_dir}/releases")
    validation.deploy(spark, stored_model_address(data_dir, 1), release_store.path)
    options = {
        "max_drop": Thresholds.max_drop,
        "warm_start": True,
        "on_any_change": True,
    }
    batch_no = 1 + sum(
        when(col("ingested_at") >= start, 1).otherwise(0) for start in DELIVERY_STARTS
    )

    report_df = from_rows(spark, [], RETRAINING_SCHEMA)
    for run_no in range(1, len(DELIVERY_STARTS) + 2):
        batch_df = staged_df.where(batch_no == run_no)
        run = PipelineRun(f"{output_dir}/journal/{run_no}")
        base_model = release_store.require_deployment(output_address.name)
        result = run_daily(
            spark,
            batch_df,
            lake_path,
            holdout,
            output_address,
            release_store.path,
            run,
            **options,
        )
        if result:
            run_metadata = {
                "run_no": run_no,
                "base_version": base_model.version,
                "model_version": output_address.version,
                "alert": result.alert,
                "deployed": result.deployed,
            }
            comparison_df = _compare_predictions(
                holdout, base_model, output_address.load(spark)
            )
            report_df = report_df.unionByName(
                comparison_df.withColumns({k: lit(v) for k, v in run_metadata.items()})
            )
            output_address = output_address.at(output_address.version + 1)
    return report_df


def model_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all models to a new store, overwrite one version and read back every parameter."""
    source_store = ModelStore(spark, table_path(data_dir, "model_store"))
    export_store = ModelStore(spark, new_scratch_path(spark, "models"))
    export_store.save_table(source_store.table())
    export_store.save_table(source_store.table("flower", 1))
    return explode_parameters(export_store.table())


def _compare_predictions(
    holdout: DataFrame, before: Classifier, after: Classifier
) -> DataFrame:
    baseline_df = classify_valid_rows(holdout, before).withColumnRenamed(
        "predicted", "predicted_before"
    )
    comparison_df = score_rows(baseline_df, after)
    return comparison_df.selectExpr(
        "row_id", "target", "predicted_before", "predicted AS predicted_after"
    )
