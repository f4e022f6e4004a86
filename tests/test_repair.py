import pytest

from tests.builders import (
    TICKET_SCHEMA,
    at,
    collect_by_site,
    collect_column,
    make_df,
    hourly,
    make_panel,
    make_reading,
    make_ticket,
)
from wattmend.operators.anomalies import DropDetector
from wattmend.operators.drift import compute_site_drift
from wattmend.operators.repair import audit_events, detect_and_repair, repair_events

MIDNIGHT_READINGS = [make_reading("a", 0, 100.0), make_reading("a", 24, 10.0)]


def test_drop_event_requires_48_low_readings_consecutive_or_not(spark):
    rows = (
        hourly("at the threshold", [100.0] * 60 + [80.0] * 48)
        + hourly("just above", [100.0] * 60 + [80.001] * 48)
        + hourly("one short", [100.0] * 60 + [1.0] * 47)
        + hourly("scattered", [100.0, 1.0, 100.0] * 48)
        + hourly("low most of the time", [100.0] * 10 + [1.0] * 60)
    )
    events = {
        row.site_id: (row.start_ts, row.end_ts)
        for row in DropDetector().detect(make_panel(spark, rows)).collect()
    }
    assert events == {
        "at the threshold": (at(60), at(107)),
        "scattered": (at(1), at(142)),
    }


@pytest.mark.parametrize(
    "settings", [{"min_duration_hours": 0}, {"min_drop_fraction": 1.5}]
)
def test_detector_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        DropDetector(**settings)


def test_replacement_median_includes_anomalous_reading(spark):
    repaired = repair_events(
        make_panel(spark, MIDNIGHT_READINGS),
        make_df(spark, [make_ticket(1, "a", 24, 24)], TICKET_SCHEMA),
    )
    assert collect_column(repaired.rows, "demand_kwh") == [100.0, 55.0]


@pytest.mark.parametrize(
    "tickets",
    [[], [make_ticket(1, "a", 0, 24, should_repair=False), make_ticket(2, "a", 24, 0)]],
)
def test_repair_is_noop_without_repairable_events(spark, tickets):
    repaired = repair_events(
        make_panel(spark, MIDNIGHT_READINGS), make_df(spark, tickets, TICKET_SCHEMA)
    )
    assert collect_column(repaired.rows, "demand_kwh") == [100.0, 10.0]


def test_overlapping_event_audits_previously_repaired_value(spark):
    tickets_df = make_df(
        spark, [make_ticket(2, "a", 20, 24), make_ticket(1, "a", 24, 30)], TICKET_SCHEMA
    )
    audit_rows = (
        audit_events(make_panel(spark, MIDNIGHT_READINGS), tickets_df, "ticket_id")
        .orderBy("ticket_id")
        .collect()
    )
    assert [
        (row.original_demand_kwh, row.repaired_demand_kwh) for row in audit_rows
    ] == [(10.0, 55.0), (55.0, 55.0)]


def test_repair_accepts_custom_detector(spark):
    class StubDetector:
        def detect(self, readings):
            return make_df(
                spark,
                [make_ticket(1, "a", 24, 30), make_ticket(2, "a", 20, 24)],
                TICKET_SCHEMA,
            ).drop("ticket_id")

    result = detect_and_repair(make_panel(spark, MIDNIGHT_READINGS), StubDetector())
    assert collect_column(result.readings.rows, "demand_kwh") == [100.0, 55.0]
    assert collect_column(result.repairs, "original_demand_kwh", "anomaly_type") == [
        55.0,
        10.0,
    ]
    assert result.events.count() == 2


def test_drift_requires_readings_before_lookback_window(spark):
    rows = (
        hourly("168 readings", [1.0] + [3.0] * 167)
        + hourly("169 readings", [2.0] + [3.0] * 168)
        + hourly("from zero", [0.0] + [3.0] * 168)
        + hourly("from nothing", [None] + [3.0] * 168)
    )
    scores = collect_by_site(compute_site_drift(make_panel(spark, rows)), "drift_score")
    assert scores == {
        "168 readings": 0.0,
        "169 readings": 0.5,
        "from zero": 3.0,
        "from nothing": None,
    }
