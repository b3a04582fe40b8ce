"""Jobs that train a model and save it to ``output``.

If ``output`` specifies a version, a rerun overwrites it; otherwise each run adds a new version.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldframe.operators import averaging, lockstep
from coldframe.operators.averaging import Schedule, init_classifier
from coldframe.operators.changes import get_unseen_rows
from coldframe.operators.evaluation import version_metrics
from coldframe.operators.examples import filter_usable_rows
from coldframe.schema import FLOWER_CLASSES
from coldframe.session import temporary_table
from coldframe.sources.files import RecordLog
from coldframe.sources.frames import from_rows
from coldframe.sources.model_store import Model, ModelAddress, load_model
from coldframe.sources.tables import Source, read_table


def train(
    spark: SparkSession,
    dataset: Source,
    output: ModelAddress,
    start: Model | None = None,
    classes: tuple[str, ...] = FLOWER_CLASSES,
    schedule: Schedule = Schedule(),
) -> ModelAddress:
    """Run sharded mini-batch training, either warm-started from ``start`` or from scratch.

    A new network infers its input size from the feature columns and output size from ``classes``.
    """
    df = read_table(spark, dataset)
    if start is None:
        return output.save(spark, averaging.train_from_scratch(df, classes, schedule))
    return output.save(spark, averaging.train(df, load_model(spark, start), schedule))


def train_on_unseen(
    spark: SparkSession,
    staging: Source,
    lake: Source,
    output: ModelAddress,
    start: ModelAddress,
    schedule: Schedule = Schedule(),
) -> ModelAddress:
    """Fine-tune a stored model on staged rows whose IDs are not yet in the lake."""
    model = start.load(spark)
    usable_df = filter_usable_rows(read_table(spark, staging), model)
    with temporary_table(
        get_unseen_rows(usable_df, read_table(spark, lake)), "unseen"
    ) as new_df:
        return output.save(spark, averaging.train(new_df, model, schedule))


def train_repeatably(
    spark: SparkSession,
    dataset: Source,
    output: ModelAddress,
    start: ModelAddress,
    schedule: Schedule = Schedule(),
) -> ModelAddress:
    """Run deterministic mini-batch training on equal-sized shards assigned by row ID."""
    trained = averaging.train_in_key_order(
        read_table(spark, dataset), start.load(spark), schedule
    )
    return output.save(spark, trained)


def train_in_lockstep(
    spark: SparkSession,
    dataset: Source,
    output: ModelAddress,
    start: ModelAddress,
    batches_per_epoch: int = 8,
    epochs: int = 2,
    learning_rate: float = Schedule.learning_rate,
) -> ModelAddress:
    """Train synchronously on a few large batches, averaging gradients across workers each step."""
    df = read_table(spark, dataset)
    model = start.load(spark)
    trained = lockstep.train_minibatches(
        df, model, batches_per_epoch, epochs, learning_rate
    )
    return output.save(spark, trained)


def train_as_workers(
    spark: SparkSession,
    dataset: Source,
    output: ModelAddress,
    start: ModelAddress | None = None,
    classes: tuple[str, ...] = FLOWER_CLASSES,
    workers: int = 2,
    batch_size: int = Schedule.batch_size,
    epochs: int = Schedule.epochs,
    learning_rate: float = Schedule.learning_rate,
) -> ModelAddress:
    """Run exact data-parallel training, synchronizing gradients after every mini-batch.

    Each step runs a Spark job, so this is only practical for small datasets or very many workers.
    """
    df = read_table(spark, dataset)
    model = start.load(spark) if start else init_classifier(df, classes)
    trained = lockstep.train_data_parallel(
        df, model, workers, batch_size, epochs, learning_rate
    )
    return output.save(spark, trained)


def train_resumably(
    spark: SparkSession,
    dataset: Source,
    checkpoints: str,
    start: ModelAddress,
    output: ModelAddress | None = None,
    epochs: int = 10,
    learning_rate: float = Schedule.learning_rate,
) -> DataFrame:
    """Run full-batch training up to epoch ``epochs``, resuming from the latest checkpoint.

    Weights and optimizer state are saved to ``checkpoints`` after every epoch, so a resumed run
    exactly matches an uninterrupted one. Returns ``loss`` and ``accuracy`` after each epoch, where
    epoch 0 is the model before training.
    """
    checkpoint_log = RecordLog(spark, checkpoints)
    model = start.load(spark)
    latest_record = checkpoint_log.latest()
    resume_state = (
        lockstep.EpochState.from_record(latest_record) if latest_record else None
    )
    df = read_table(spark, dataset)
    for epoch_state in lockstep.train_full_batch(
        df, model, epochs, learning_rate, resume_state
    ):
        checkpoint_log.write(epoch_state.epoch, epoch_state.to_record())

    records = [checkpoint_log.read(epoch) for epoch in range(epochs + 1)]
    if output and records[-1]:
        final_state = lockstep.EpochState.from_record(records[-1])
        output.save(spark, model.with_parameters(final_state.parameters))
    epoch_metrics = (record["fit"] if record else {} for record in records)
    history = [
        (epoch, m.get("loss"), m.get("accuracy"))
        for epoch, m in enumerate(epoch_metrics)
    ]
    return from_rows(spark, history, "epoch int, loss double, accuracy double")


def choose_learning_rate(
    spark: SparkSession,
    dataset: Source,
    holdout: Source,
    output: ModelAddress,
    start: ModelAddress,
    rates: tuple[float, ...] = (0.0001, 0.001, 0.01),
    steps: int = 10,
) -> DataFrame:
    """Sweep learning rates from the same weights and save the model with the best holdout accuracy.

    Ties go to the lower rate. Returns one row per rate, or none if either input has no usable rows.
    """
    schema = "learning_rate double, train_loss double, holdout_accuracy double, chosen boolean"
    train_df = read_table(spark, dataset)
    holdout_df = read_table(spark, holdout)
    trials = lockstep.sweep_learning_rates(
        train_df, start.load(spark), sorted(rates), steps
    )
    if not trials:
        return from_rows(spark, [], schema)
    candidates = [replace(trial.model, version=idx) for idx, trial in enumerate(trials)]
    metrics_df = version_metrics(holdout_df, candidates).where(col("n_rows") > 0)
    accuracies = dict(sorted(metrics_df.select("model_version", "accuracy").collect()))
    best_idx = max(accuracies, key=accuracies.get, default=None)
    if best_idx is not None:
        output.save(spark, trials[best_idx].model)
    report = [
        (trials[idx].learning_rate, trials[idx].train_loss, accuracy, idx == best_idx)
        for idx, accuracy in accuracies.items()
    ]
    return from_rows(spark, report, schema)


def retrain_weekly(
    spark: SparkSession,
    staging: Source,
    output: ModelAddress,
    start: ModelAddress,
    steps: int = 3,
    learning_rate: float = Schedule.learning_rate,
) -> DataFrame:
    """Replay weekly retraining over the staged rows, saving one model version per week.

    Returns the model's metrics on each week's rows before and after training on them.
    """
    df = read_table(spark, staging)
    model = start.load(spark)
    weeks = lockstep.train_week_by_week(df, model, steps, learning_rate)
    output.save(spark, *(week.model for week in weeks))
    return from_rows(
        spark,
        [
            (w.start, w.n_rows, w.accuracy_before, w.loss_before, w.loss_after)
            for w in weeks
        ],
        "week_start date, n_rows bigint, accuracy_before double, loss_before double, "
        "loss_after double",
    )
