"""Streaming tests for late data, duplicate deliveries and crash recovery."""

import os
from datetime import UTC, date, datetime, timedelta
from itertools import count

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from coldframe.jobs.maintenance import compact
from coldframe.operators.averaging import Schedule
from coldframe.schema import LABEL_SCHEMA, REQUEST_SCHEMA
from coldframe.sources.dataset import Dataset
from coldframe.sources.frames import from_rows
from coldframe.sources.model_store import ModelAddress, ModelStore
from coldframe.sources.releases import ReleaseStore
from coldframe.sources.tables import read_table
from coldframe.streaming import ingestion, labelling, monitoring, serving, training
from coldframe.streaming.runner import STATE_STORE_CONF, StreamRunner
from tests.support import (
    make_flower_rows,
    load_model_versions,
    random_model,
    collect_sorted,
    rule_based_model,
    fail_once,
)

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
YEAR = timedelta(days=365)


class StreamDirs:
    """Landing, output and checkpoint directories for a streaming query under test."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.numbers = count()
        self.landing = f"{root}/landing"
        self.output = f"{root}/output"
        self.runner = StreamRunner(f"{root}/checkpoint")

    def deliver(self, df, folder="landing"):
        df.coalesce(1).write.parquet(f"{self.root}/{folder}/{next(self.numbers)}")

    def stage(self, targets, ingested_at, first_id=0):
        df = make_flower_rows(self.spark, targets, first_id)
        self.deliver(df.withColumn("ingested_at", lit(ingested_at).cast("timestamp")))

    def request(self, *requests):
        """Write synthetic ``(request_id, received_at, payload)`` requests to the landing path."""
        rows = [
            (request_id, 1, None, received_at, payload)
            for request_id, received_at, payload in requests
        ]
        self.deliver(from_rows(self.spark, rows, REQUEST_SCHEMA))

    def models(self, *models):
        return ModelAddress(f"{self.root}/models", "m").save(self.spark, *models)

    def result(self, *columns):
        return collect_sorted(read_table(self.spark, self.output).selectExpr(*columns))


@pytest.fixture
def site(spark, tmp_path):
    return StreamDirs(spark, tmp_path)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that runs a query and fails it after a write, before it checkpoints."""

    def crash(cls, method_name, start_query):
        fail_once(monkeypatch, cls, method_name, after=True)
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query().awaitTermination()

    return crash


def test_each_staged_file_is_processed_once(spark, site):
    def run():
        ingestion.process_arrivals(
            spark, site.landing, site.output, site.runner
        ).awaitTermination()
        return site.result("target")

    site.stage([0], NOON)
    assert run() == run() == [(0,)]
    site.stage([0, 1], None)
    assert run() == [(0,), (0,), (1,)]
    assert not STATE_STORE_CONF.keys() & spark.conf.getAll.keys()


def test_rows_streamed_after_compaction_are_preserved(spark, site):
    for target in (0, 1):
        site.stage([target], NOON)
        ingestion.process_arrivals(
            spark, site.landing, site.output, site.runner
        ).awaitTermination()
        assert spark.read.parquet(site.output).count() == target + 1
        compact(spark, site.output)
    assert site.result("target") == [(0,), (1,)]


def test_file_sink_directory_cannot_be_shared_with_other_writers(spark, site):
    site.request((1, NOON, "[[0,0,0,0]]"))
    model = site.models(rule_based_model())
    serving.answer_arrivals(
        spark, site.landing, model, site.output, site.runner
    ).awaitTermination()
    with pytest.raises(ValueError, match="_spark_metadata"):
        compact(spark, site.output)
    with pytest.raises(FileExistsError, match="would hide"):
        serving.answer_arrivals(spark, site.landing, model, model.store, site.runner)


def test_file_with_an_old_modification_time_is_not_skipped(spark, site):
    site.stage([0], NOON)
    ingestion.process_arrivals(
        spark, site.landing, site.output, site.runner
    ).awaitTermination()
    site.stage([1], NOON)
    for path in (site.root / "landing/1").iterdir():
        os.utime(path, (path.stat().st_mtime - YEAR.total_seconds(),) * 2)
    ingestion.process_arrivals(
        spark, site.landing, site.output, site.runner
    ).awaitTermination()
    assert site.result("target") == [(0,), (1,)]


def test_csv_stream_writes_no_duplicates_after_crash_between_sinks(
    spark, site, crash_after
):
    def start_query():
        quarantine_path = f"{site.root}/bad"
        return ingestion.ingest_csv_arrivals(
            spark, site.landing, site.output, quarantine_path, site.runner
        )

    header = "sepal_length,sepal_width,petal_length,petal_width,species\n"
    (site.root / "landing").mkdir()
    # The second data row is deliberately malformed.
    (site.root / "landing/a.csv").write_text(
        header + "1,1,1,1,virginica\n1,x,1,1,setosa\n"
    )
    crash_after(Dataset, "commit", start_query)
    (site.root / "landing/b.csv").write_text(
        header + "2,2,2,2,aster\n3,3,3,3,virginica\n"
    )
    start_query().awaitTermination()
    assert site.result("sepal_length", "target") == [(1.0, 2), (2.0, -1), (3.0, 2)]
    assert read_table(spark, f"{site.root}/bad").count() == 1


def test_upsert_ignores_late_stale_versions(spark, site, crash_after):
    def start_query():
        return ingestion.upsert_arrivals(spark, site.landing, site.output, site.runner)

    site.stage([1, 1], NOON)
    crash_after(Dataset, "commit", start_query)
    site.stage([2, 2, 2], None)
    site.stage([0], NOON + YEAR, first_id=1)
    start_query().awaitTermination()
    assert site.result("row_id", "target") == [(0, 1), (1, 0), (2, 2)]


def test_stream_join_without_watermark_matches_late_rows_on_either_side(
    spark, site, crash_after
):
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)

    def start_query():
        input_paths = f"{site.root}/measured", f"{site.root}/labelled"
        return labelling.pair_arrivals(spark, *input_paths, site.output, site.runner)

    def write_inputs(measurements, labels):
        for row_id, measured_at in measurements:
            df = (
                make_flower_rows(spark, [0], row_id)
                .drop("target")
                .withColumn("measured_at", lit(measured_at))
            )
            site.deliver(df, "measured")
        site.deliver(from_rows(spark, labels, LABEL_SCHEMA), "labelled")

    write_inputs(
        [(1, NOON), (9, NOON + YEAR)], [(1, 0, NOON), (2, 1, NOON + week), (2, 5, None)]
    )
    crash_after(Dataset, "commit", start_query)
    out_of_window_labels = [
        (1, 6, NOON - microsecond),
        (1, 7, NOON + week + microsecond),
    ]
    write_inputs(
        [(2, NOON)], [(1, 0, NOON), (1, 2, NOON + week), *out_of_window_labels]
    )
    start_query().awaitTermination()
    assert site.result("row_id", "target") == [(1, 0), (1, 0), (1, 2), (2, 1)]

    write_inputs([], [(9, 1, NOON + YEAR)])
    start_query().awaitTermination()
    assert site.result("row_id", "target")[4:] == [(9, 1)]


def test_stream_join_distributes_hot_key_without_amplifying_small_batches(spark, site):
    def run_join(labels_df):
        site.deliver(
            labels_df.selectExpr("*", "1L target").withColumns(
                make_timestamp_column("labelled")
            ),
            "right",
        )
        input_paths = f"{site.root}/left", f"{site.root}/right"
        query = labelling.pair_arrivals(spark, *input_paths, site.output, site.runner)
        query.awaitTermination()
        return query.lastProgress

    def make_timestamp_column(prefix):
        return {f"{prefix}_at": lit(NOON)}

    site.deliver(
        make_flower_rows(spark, [0, 0]).withColumns(make_timestamp_column("measured")),
        "left",
    )
    run_join(spark.range(20_000).selectExpr("0L row_id"))
    rows_per_file = collect_sorted(
        spark.read.parquet(site.output).groupBy("_metadata.file_name").count()
    )
    assert (
        sum(n for _, n in rows_per_file) == 20_000
        and max(n for _, n in rows_per_file) < 7000
    )
    progress = run_join(spark.range(1, 2).toDF("row_id"))
    assert progress.numInputRows == progress.stateOperators[0].numRowsUpdated == 1


def test_stream_join_with_watermark_matches_same_rows_and_evicts_state(spark, site):
    # Daylight saving time starts in the session time zone within a week of this timestamp.
    before_dst = datetime(2025, 9, 25, tzinfo=UTC)
    week = timedelta(hours=168)
    input_paths = f"{site.root}/measured", f"{site.root}/labelled"
    batches = [
        (1, before_dst, [(1, 0, before_dst)]),
        (
            2,
            before_dst + YEAR,
            [
                (1, 1, before_dst + week),
                (1, 7, before_dst + week + timedelta(seconds=1)),
            ],
        ),
        (3, before_dst + YEAR, [(2, 2, before_dst + YEAR)]),
    ]
    for row_id, measured_at, labels in batches:
        site.deliver(
            make_flower_rows(spark, [0], row_id).withColumn(
                "measured_at", lit(measured_at)
            ),
            "measured",
        )
        site.deliver(from_rows(spark, labels, LABEL_SCHEMA), "labelled")
        query = labelling.pair_arrivals(
            spark, *input_paths, site.output, site.runner, 168, "10 days"
        )
        query.awaitTermination()
    assert site.result("row_id", "target") == [(1, 0), (1, 1), (2, 2)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


@pytest.mark.parametrize(
    ("max_lateness", "answered"), [(None, [1, 2, 3]), ("1 day", [1, 2])]
)
def test_serving_deduplicates_requests(spark, site, max_lateness, answered):
    model = site.models(rule_based_model())
    for batch in (
        [(1, NOON), (2, NOON + YEAR)],
        [(1, NOON), (2, NOON + YEAR), (3, NOON)],
    ):
        site.request(
            *(
                (request_id, received_at, "[[1,0,0,0]]")
                for request_id, received_at in batch
            )
        )
        serving.answer_arrivals(
            spark, site.landing, model, site.output, site.runner, max_lateness
        ).awaitTermination()
    assert site.result("request_id", "response") == [
        (n, '["versicolor"]') for n in answered
    ]


def test_restart_loads_deployed_model_without_rescoring_requests(spark, site):
    model = site.models(rule_based_model(), rule_based_model(shift=1))
    release_store = ReleaseStore(spark, f"{site.root}/releases")
    for version in (1, 2):
        release_store.deploy(model.at(version).load(spark))
        site.request(
            *((request_id, NOON, "[[0,0,0,0]]") for request_id in range(version))
        )
        serving.answer_with_deployed(
            spark, site.landing, release_store.path, "m", site.output, site.runner
        ).awaitTermination()
    assert site.result("model_version", "response") == [
        (1, '["setosa"]'),
        (2, '["versicolor"]'),
    ]


def test_running_stream_follows_deployments_and_rollbacks(spark, site):
    model = site.models(rule_based_model(), rule_based_model(shift=1))
    release_store = ReleaseStore(spark, f"{site.root}/releases")
    release_store.deploy(model.at(1).load(spark))
    (site.root / "landing").mkdir()
    interval_runner = StreamRunner(site.runner.checkpoint, every="50 milliseconds")
    query = serving.answer_following_deployments(
        spark, site.landing, release_store.path, "m", site.output, interval_runner
    )
    try:
        for request_id, version in enumerate((1, 2, 1)):
            release_store.deploy(model.at(version).load(spark))
            site.request((request_id, NOON, "[[0,0,0,0]]"))
            # The first call can return based on a listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert site.result("request_id", "model_version") == [(0, 1), (1, 2), (2, 1)]


def test_committed_responses_are_preserved_after_crash(spark, site, crash_after):
    model = site.models(rule_based_model(), rule_based_model(shift=1))
    release_store = ReleaseStore(spark, f"{site.root}/releases")

    def start_query():
        return serving.answer_following_deployments(
            spark, site.landing, release_store.path, "m", site.output, site.runner
        )

    release_store.deploy(model.at(1).load(spark))
    site.request((1, NOON, "[[0,0,0,0]]"))
    crash_after(Dataset, "commit", start_query)
    release_store.deploy(model.at(2).load(spark))
    site.request((1, NOON, "[[0,0,0,0]]"), (2, NOON, "[[0,0,0,0]]"))
    start_query().awaitTermination()
    assert site.result("request_id", "model_version") == [(1, 1), (2, 2)]


def test_late_rows_update_accuracy_windows(spark, site, crash_after):
    model = site.models(rule_based_model(shift=1))

    def start_query():
        return monitoring.watch_accuracy(
            spark, site.landing, model, site.output, site.runner, 2
        )

    site.stage([2, 2, 2], NOON)
    site.stage([2], NOON + YEAR)
    crash_after(Dataset, "commit", start_query)
    site.stage([0], NOON - timedelta(days=1))
    start_query().awaitTermination()
    assert site.result("window_start", "n_rows", "accuracy", "alert")[:3] == [
        (date(2025, 3, 8), 1, 0.0, True),
        (date(2025, 3, 9), 4, 0.75, False),
        (date(2025, 3, 10), 3, 1.0, False),
    ]


def test_traffic_counts_ignore_duplicate_requests(spark, site):
    model = site.models(rule_based_model())
    first_request = (1, NOON, "[[0,0,0,0],[2,0,0,0],[2,0,0,0]]")
    for batch in (
        [first_request],
        [first_request, (2, NOON, "[["), (3, NOON - timedelta(seconds=1), None)],
    ):
        site.request(*batch)
        query = monitoring.count_traffic(
            spark, site.landing, model, site.output, site.runner
        )
        query.awaitTermination()
    assert [row[1:] for row in site.result("*")] == [(1, 1, 0, 0, 0), (2, 1, 1, 0, 2)]


def test_request_drift_flags_only_the_drifted_feature(spark, site):
    site.request(*((request_id, NOON, "[[1,3,3,7.5]]") for request_id in range(50)))
    baseline_df = make_flower_rows(spark, [1] * 50)
    monitoring.watch_request_drift(
        spark, site.landing, baseline_df, site.output, site.runner
    ).awaitTermination()
    drifted_features = [
        name for name, drifted in site.result("feature", "drifted") if drifted
    ]
    assert drifted_features == ["petal_width"]


def test_training_does_not_reprocess_delivery_after_crash(spark, site, crash_after):
    initial_address = site.models(random_model())

    def start_query():
        return training.train_on_arrivals(
            spark,
            site.landing,
            initial_address,
            initial_address.store,
            site.runner,
            Schedule(epochs=1),
        )

    site.deliver(make_flower_rows(spark, [0]))
    crash_after(ModelStore, "save", start_query)
    site.deliver(make_flower_rows(spark, [0]))
    start_query().awaitTermination()
    history = [
        model.parameters for model in load_model_versions(spark, initial_address)
    ]
    assert np.abs(np.diff(history, axis=0)).max(axis=1) == pytest.approx([0.001, 0.001])


def test_each_pending_delivery_creates_one_model_version_regardless_of_size(
    spark, site, crash_after
):
    initial_address = site.models(random_model())
    runner = StreamRunner(site.runner.checkpoint, max_batch_bytes=1)

    def start_query():
        return training.train_on_arrivals(
            spark,
            site.landing,
            initial_address,
            initial_address.store,
            runner,
            Schedule(epochs=1),
        )

    for name, n_files in (("c", 1), ("a", 3), ("b", 1)):
        make_flower_rows(spark, [0, 1, 2]).repartition(n_files).write.parquet(
            f"{site.landing}/{name}"
        )
    crash_after(ModelStore, "save", start_query)
    start_query().awaitTermination()
    assert [
        model.origin[-2:] for model in load_model_versions(spark, initial_address)[1:]
    ] == ["/c", "/a", "/b"]
