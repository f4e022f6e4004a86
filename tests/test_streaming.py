"""Streaming tests for revisions, late data and restarts. Each delivery is processed by a newly started query."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    TICKET_SCHEMA,
    make_arrow_table,
    at,
    collect_by_site,
    collect_column,
    make_df,
    hourly,
    make_panel,
    make_reading,
    save,
    make_ticket,
)
from wattmend import cli
from wattmend.operators.anomalies import DropDetector
from wattmend.schemas import DELIVERY_SCHEMA, ISSUED_FORECAST_SCHEMA
from wattmend.sources.store import TableStore, Transaction
from wattmend.streaming import ingest, learning, monitors
from wattmend.streaming.feeds import FileSource


class LandingZone:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, folder, schema=DELIVERY_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.types = schema
        self.feed = FileSource(str(folder))

    def deliver(self, *rows):
        save(
            rows,
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.types,
        )


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def _run_stream(start, store, landing, *rows):
    landing.deliver(*rows)
    start(store.folder).awaitTermination()


def test_ingest_keeps_highest_id_regardless_of_arrival_order(spark, landing, store):
    run = partial(
        _run_stream, partial(ingest.start_ingest, spark, landing.feed), store, landing
    )
    null_key_row = make_reading(None, 0, 1.0, reading_id=3)
    run(
        make_reading("a", 0, 1.0, reading_id=9),
        make_reading("a", 30, 2.0, reading_id=2),
        null_key_row,
    )
    run(
        make_reading("a", 0, 5.0, reading_id=1),
        make_reading("a", 30, None, reading_id=7),
        null_key_row,
    )
    assert collect_column(store.read("readings"), "demand_kwh") == [1.0, None]
    assert store.read("quarantine").count() == 1


def test_store_copied_without_checkpoint_accepts_new_batches(
    spark, landing, store, tmp_path
):
    start = partial(ingest.start_ingest, spark, landing.feed)
    _run_stream(start, store, landing, make_reading("a", 0, 1.0))
    copied_store = TableStore(spark, str(tmp_path / "copy"))
    shutil.copytree(
        store.folder, copied_store.folder, ignore=shutil.ignore_patterns("_checkpoint")
    )
    _run_stream(start, copied_store, landing, make_reading("a", 1, 2.0, reading_id=1))
    assert collect_column(copied_store.read("readings"), "demand_kwh") == [1.0, 2.0]


def test_missing_reading_id_fails_query(spark, landing, store):
    with pytest.raises(StreamingQueryException, match="has no reading_id"):
        _run_stream(
            partial(ingest.start_ingest, spark, landing.feed),
            store,
            landing,
            make_reading("a", 0, 1.0, reading_id=None),
        )


def test_features_bootstrap_from_history_and_updates_take_precedence(
    spark, landing, store, tmp_path
):
    history_path = save(
        [make_reading("a", 0, 1.0, reading_id=99), make_reading("b", 5, 2.0)],
        tmp_path / "history.parquet",
    )
    landing.deliver(make_reading("a", 0, 7.0, reading_id=1))
    cli.main(["stream-features", history_path, landing.feed.folder, store.folder])
    assert collect_by_site(store.read("features"), "lag_1") == {"a": 7.0, "b": 2.0}


def test_batch_retried_after_write_failure_is_counted_exactly_once(
    spark, landing, store, monkeypatch
):
    start = partial(monitors.start_quality_monitor, spark, landing.feed)
    original_upsert = Transaction.upsert

    def fail_on_report_upsert(self, table, *args):
        if table == "report":
            raise InterruptedError
        return original_upsert(self, table, *args)

    _run_stream(start, store, landing, *hourly("a", [1.0]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "upsert", fail_on_report_upsert)
        _run_stream(start, store, landing, *hourly("a", [1.0, 2.0]))
    start(store.folder).awaitTermination()
    assert [
        (row.row_count, row.redelivered_rows) for row in store.read("report").collect()
    ] == [(3, 1)]


def test_revision_retracts_alert(spark, landing, store):
    history = make_panel(spark, hourly("a", [10.0] * 3))
    start = partial(
        monitors.start_drop_alerts,
        history,
        landing.feed,
        detector=DropDetector(min_duration_hours=2),
    )
    _run_stream(start, store, landing, *hourly("a", [1.0, 1.0], first_hour=23))
    assert collect_by_site(store.read("alerts"), "alert_ts") == {"a": at(24)}
    _run_stream(start, store, landing, make_reading("a", 23, 10.0, reading_id=5))
    assert store.read("alerts").isEmpty()


def test_audit_reflects_revisions_of_repaired_readings(spark, landing, store):
    history = make_panel(spark, hourly("a", [10.0]))
    tickets_df = make_df(spark, [make_ticket(1, "a", 24, 25)], TICKET_SCHEMA)
    run = partial(
        _run_stream,
        partial(ingest.start_repair, history, tickets_df, landing.feed),
        store,
        landing,
    )
    run(*hourly("a", [1.0, 2.0], first_hour=24))
    run(make_reading("a", 24, 3.0, reading_id=5))
    assert collect_column(store.read("healed"), "demand_kwh") == [10.0, 2.0]
    assert [
        (row.original_demand_kwh, row.repaired_demand_kwh)
        for row in store.read("audit").collect()
    ] == [(3, 10)]


def test_drift_score_reflects_late_data_and_revisions_of_past_days(
    spark, landing, store
):
    run = partial(
        _run_stream,
        partial(monitors.start_drift_scores, spark, landing.feed, lookback=2),
        store,
        landing,
    )
    run(
        make_reading("a", 0, 9.0),
        make_reading("a", 24, 3.0),
        make_reading("a", 72, 8.0),
    )
    run(
        make_reading("a", 0, 1.0, reading_id=5),
        make_reading("a", 48, 4.0, reading_id=6),
    )
    assert collect_by_site(store.read("scores"), "drift_score") == {"a": (6 - 2) / 2}


def test_revising_extreme_outlier_removes_its_effect_on_model(spark, landing, store):
    run = partial(
        _run_stream,
        partial(learning.start_baseline_fit, spark, landing.feed),
        store,
        landing,
    )
    run(
        make_reading("a", 0, 0.1),
        make_reading("a", 24, 3.4e38),
        make_reading("a", 25, 7.0),
    )
    run(
        make_reading("a", 24, 0.3, reading_id=5),
        make_reading("a", 25, None, reading_id=6),
    )
    assert [tuple(row) for row in store.read("model").collect()] == [
        ("a", 0, 2, pytest.approx(0.2))
    ]


def test_forecast_can_arrive_before_reading_and_be_retracted(
    spark, landing, store, tmp_path
):
    forecast_landing = LandingZone(tmp_path / "points", ISSUED_FORECAST_SCHEMA)
    start = partial(
        monitors.start_forecast_scoring, spark, landing.feed, forecast_landing.feed
    )
    forecast_key = {"site_id": "a", "timestamp": at(0), "provider": "p"}
    _run_stream(
        start,
        store,
        forecast_landing,
        forecast_key | {"point_id": 1, "prediction_kwh": 5.0},
    )
    _run_stream(start, store, landing, make_reading("a", 0, 4.0))
    assert [row.mae for row in store.read("metrics").collect()] == [1.0]
    _run_stream(start, store, forecast_landing, forecast_key | {"point_id": 2})
    assert store.read("metrics").isEmpty()


@pytest.mark.parametrize("zone", [None, "UTC"])
def test_ingests_parquet_written_by_pandas(spark, landing, store, zone):
    pandas_df = make_arrow_table(hourly("a", [1.0, 2.0], first_hour=23)).to_pandas(
        coerce_temporal_nanoseconds=True
    )
    pandas_df = pandas_df.assign(
        timestamp=pandas_df.timestamp.dt.tz_localize(zone), meter_note="fine"
    )
    pandas_df.to_parquet(landing.folder / "from-pandas.parquet")
    cli.main(["stream-ingest", landing.feed.folder, store.folder, "--time-unit", "ns"])
    assert collect_column(store.read("readings"), "timestamp") == [at(23), at(24)]


@pytest.mark.parametrize(
    "start",
    [
        lambda history, feed: partial(ingest.start_ingest, history.spark, feed),
        lambda history, feed: partial(learning.start_baseline_fit, history.spark, feed),
        lambda history, feed: partial(learning.start_next_step_features, history, feed),
        lambda history, feed: partial(
            monitors.start_quality_monitor, history.spark, feed
        ),
        lambda history, feed: partial(monitors.start_drop_alerts, history, feed),
        lambda history, feed: partial(
            monitors.start_drift_scores, history.spark, feed, lookback=30
        ),
    ],
    ids=["ingest", "baseline", "features", "quality", "alerts", "drift"],
)
def test_single_row_batch_appends_few_rows_without_rewriting_files(
    spark, landing, store, start
):
    def snapshot_files():
        return {
            (path, path.stat().st_mtime_ns)
            for path in Path(store.folder).rglob("*.parquet")
        }

    sites = [f"site {i}" for i in range(20)]
    run = partial(
        _run_stream,
        start(
            make_panel(spark, [make_reading(site, -1, 10.0) for site in sites]),
            landing.feed,
        ),
        store,
        landing,
    )
    run(*(row for site in sites for row in hourly(site, [1.0] * 60)))
    files_before = snapshot_files()
    run(make_reading("site 3", 60, 2.0, reading_id=5000))
    assert files_before < snapshot_files()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path, _ in snapshot_files() - files_before
        )
        <= 5
    )
