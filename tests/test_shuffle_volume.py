"""Check that jobs shuffle no more rows than necessary. All sites and values are synthetic."""

from functools import partial
from pathlib import Path

import pytest

from tests import builders
from tests.builders import at, collect_column, make_df, hourly, make_reading, save
from tests.shuffles import (
    create_large_table_session,
    count_shuffled_rows,
    shuffles_of_writes,
)
from wattmend.plans.deliveries import merge_delivery
from wattmend.plans.quarantine import run_quarantine
from wattmend.scaling.limits import BROADCAST_ROWS_SETTING
from wattmend.scaling.sieve import drop_superseded
from wattmend.schemas import ISSUED_FORECAST_SCHEMA
from wattmend.sources.store import TableStore
from wattmend.streaming import ingest, learning, monitors
from wattmend.streaming.feeds import FileSource

FLEET_READINGS = [row for site in "abc" for row in hourly(site, [1.0] * 960)]
REVISED_READING = make_reading("a", 0, 41.0, reading_id=9000)


@pytest.fixture(scope="module")
def session(spark):
    return create_large_table_session(spark)


@pytest.fixture
def store(session, tmp_path):
    return TableStore(session, str(tmp_path / "store"))


@pytest.fixture
def feed(tmp_path):
    save(FLEET_READINGS, tmp_path / "feed" / "first.parquet")
    return FileSource(str(tmp_path / "feed"))


def _stream_and_revise(start_query, feed, store):
    """Stream the fleet's readings, then one revised reading, and return the number of rows shuffled."""
    with shuffles_of_writes() as shuffle_counts:
        start_query(store.folder).awaitTermination()
        save([REVISED_READING], Path(feed.folder) / "second.parquet")
        start_query(store.folder).awaitTermination()
    return sum(shuffle_counts)


@pytest.mark.parametrize(
    "arrivals",
    [[], [None] * 6, [1] * 6, [5, None, 0, 3, 3, 9, 1, 7, 2], [0, 0, 0, 1, 1, 1]],
)
def test_replay_preserves_all_rows_without_shuffling(session, tmp_path, arrivals):
    rows = [
        make_reading("a", hour, 1.0, received_at=at(arrival))
        for hour, arrival in enumerate(arrivals)
    ]
    with shuffles_of_writes() as shuffle_counts:
        source = FileSource.replay(
            make_df(session, rows).coalesce(1), str(tmp_path / "feed"), "received_at"
        )
    replayed_df = session.read.parquet(source.folder)
    assert collect_column(replayed_df, "received_at") == [
        at(arrival) for arrival in arrivals
    ] and not sum(shuffle_counts)
    assert not rows or len(replayed_df.inputFiles()) > source.files_per_batch


@pytest.mark.parametrize("blocks", [0, 1, 1000])
def test_deduplication_keeps_latest_row_regardless_of_filter_saturation(spark, blocks):
    session = create_large_table_session(spark)
    session.conf.set(BROADCAST_ROWS_SETTING, blocks)
    df = session.range(3000).selectExpr("nullif(id % 2500, 7) AS key", "id AS version")
    latest_df = drop_superseded(df, ["key"], "version")
    assert collect_column(latest_df, "version", "version") == list(range(500, 3000))
    assert blocks < 1000 or count_shuffled_rows(latest_df) < 2000


def test_drift_shuffles_each_reading_once_and_lists_only_lookback_readings(
    session, feed, store
):
    start_query = partial(monitors.start_drift_scores, session, feed, lookback=160)
    assert _stream_and_revise(start_query, feed, store) < 1.3 * len(FLEET_READINGS)
    assert collect_column(
        store.read("scores"), "drift_score", "site_id"
    ) == pytest.approx([0.05 / 1.05, 0, 0])
    assert tuple(
        store.read("days").selectExpr("count(*)", "sum(size(listed))").first()
    ) == (3 * 40, 3 * 160)


def test_drift_backfills_daily_aggregates_from_stored_readings(session, feed, store):
    existing_df = ingest.prepare_readings(make_df(session, hourly("z", [1.0, 3.0])))
    store.apply(
        "load", lambda update: ingest.upsert_readings(update, "readings", existing_df)
    )
    monitors.start_drift_scores(
        session, feed, store.folder, lookback=1
    ).awaitTermination()
    assert collect_column(store.read("scores"), "drift_score", "site_id") == [
        0,
        0,
        0,
        2,
    ]


def test_ingest_shuffles_only_readings_with_duplicate_keys(session, feed, store):
    ingest_shuffled_rows = _stream_and_revise(
        partial(ingest.start_ingest, session, feed), feed, store
    )
    assert ingest_shuffled_rows + count_shuffled_rows(store.read("readings")) < 20
    assert collect_column(store.read("readings"), "demand_kwh") == [41.0] + [1.0] * (
        len(FLEET_READINGS) - 1
    )


def test_quarantine_shuffles_only_records_with_duplicate_keys(session, tmp_path):
    dataset_path = save(
        [*FLEET_READINGS, REVISED_READING, REVISED_READING, make_reading("d", 0, -1.0)],
        tmp_path / "raw.parquet",
    )
    with shuffles_of_writes() as shuffle_counts:
        records = run_quarantine(session, dataset_path, str(tmp_path / "out"))
    assert sum(shuffle_counts) < 50
    assert records.accepted.count() == len(FLEET_READINGS)
    assert collect_column(records.quarantine, "reason") == [
        "superseded",
        "negative_demand",
    ]


def test_scoring_shuffles_only_readings_on_forecast_dates(
    session, feed, store, tmp_path
):
    forecast_point = {
        "site_id": "a",
        "timestamp": at(0),
        "provider": "p",
        "point_id": 1,
        "prediction_kwh": 5.0,
    }
    save(
        [forecast_point], tmp_path / "points" / "first.parquet", ISSUED_FORECAST_SCHEMA
    )
    start_query = partial(
        monitors.start_forecast_scoring,
        session,
        feed,
        FileSource(str(tmp_path / "points")),
    )
    assert _stream_and_revise(start_query, feed, store) < 0.1 * len(FLEET_READINGS)
    assert [row.mae for row in store.read("metrics").collect()] == [36.0]


def test_merge_shuffles_history_once(session, store, tmp_path):
    history_path = save(FLEET_READINGS, tmp_path / "history.parquet")
    delivery_path = save([REVISED_READING], tmp_path / "delivery.parquet")
    with shuffles_of_writes() as shuffle_counts:
        merged_df = merge_delivery(session, history_path, delivery_path, store.folder)
    assert sum(shuffle_counts) + count_shuffled_rows(merged_df) < 1.1 * len(
        FLEET_READINGS
    )
    assert collect_column(merged_df, "origin") == ["replaced"] + ["history"] * (
        len(FLEET_READINGS) - 1
    )


def test_streaming_baseline_shuffles_each_reading_once(session, feed, store):
    assert _stream_and_revise(
        partial(learning.start_baseline_fit, session, feed), feed, store
    ) < 1.3 * len(FLEET_READINGS)
    assert (
        collect_column(store.read("model"), "mean_kwh", "site_id", "hour")
        == [2.0] + [1.0] * 71
    )


def test_repair_looks_up_values_only_for_ticketed_readings(
    session, feed, store, monkeypatch
):
    lookup_row_counts = []

    def look_up_spy(df, *args, original_look_up=ingest.look_up, **kwargs):
        lookup_row_counts.append(df.count())
        return original_look_up(df, *args, **kwargs)

    monkeypatch.setattr(ingest, "look_up", look_up_spy)
    tickets_df = make_df(
        session, [builders.make_ticket(1, "a", 0, 1)], builders.TICKET_SCHEMA
    )
    ingest.start_repair(
        builders.make_panel(session, hourly("a", [7.0])), tickets_df, feed, store.folder
    ).awaitTermination()
    assert lookup_row_counts == [2]
    assert collect_column(store.read("healed"), "demand_kwh") == [7.0] + [1.0] * (
        len(FLEET_READINGS) - 1
    )
