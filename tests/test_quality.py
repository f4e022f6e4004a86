import pytest

from tests.builders import at, hourly, make_panel, make_reading, save
from wattmend.errors import InvalidInput
from wattmend.operators.sequences import build_history_report, require_min_history
from wattmend.plans.quarantine import run_quarantine


def test_every_record_is_accepted_or_quarantined_unmodified(spark, tmp_path):
    valid_row = make_reading("a", 0, 1.0, is_holiday=None, reading_id=5)
    rows = [
        valid_row,
        valid_row,
        make_reading("a", 0, 2.0, reading_id=4),
        make_reading("a", 1, -1.0, is_holiday=None, meter_note="odd"),
    ]
    records = run_quarantine(
        spark, save(rows, tmp_path / "raw.parquet"), str(tmp_path / "out")
    )
    assert [(row.reading_id, row.is_holiday) for row in records.accepted.collect()] == [
        (5, False)
    ]
    rejected = {
        (row.reason, row.is_holiday, row.meter_note)
        for row in records.quarantine.collect()
    }
    assert rejected == {("superseded", False, None), ("negative_demand", None, "odd")}


def test_min_history_check_passes_with_exactly_30_readings(spark):
    readings = make_panel(spark, hourly("a", range(30)))
    require_min_history(readings)
    assert tuple(build_history_report(readings).first()) == (1, 30, 0, True, 28, 24)


@pytest.mark.parametrize("hours", [0, 29])
def test_min_history_check_raises_below_30_readings(spark, hours):
    with pytest.raises(InvalidInput):
        require_min_history(make_panel(spark, hourly("a", range(hours))))
