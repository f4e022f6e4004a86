"""Check that approximate statistics stay within their rank error bounds, compared with an exact sort."""

import math

import numpy as np
import pytest

from tests import odd_fleet
from tests.builders import make_df, to_sorted_pandas, make_panel, make_reading
from wattmend.operators.sketches import (
    approx_detect_drops,
    approx_fleet_profile,
    approx_margins,
)
from wattmend.schemas import READING_KEY, MEASURES
from wattmend.sources.telemetry import conform_to_schema


def _assert_near_rank(estimate, values, quantile, tolerance):
    sorted_values = np.sort(values)
    min_rank = max(math.floor((quantile - tolerance) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + tolerance) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.fixture(scope="module")
def readings(any_layout):
    return make_panel(any_layout, odd_fleet.history())


def test_drop_detection_is_exact_given_approximate_median(readings):
    readings_by_site = dict(
        list(
            to_sorted_pandas(readings.rows)
            .dropna(subset="demand_kwh")
            .groupby("site_id")
        )
    )
    results = approx_detect_drops(readings).collect()
    assert {row.site_id for row in results} == set(readings_by_site)
    for row in results:
        site_pdf = readings_by_site[row.site_id]
        _assert_near_rank(row.median_kwh, site_pdf.demand_kwh, 0.5, 0.01)
        low_timestamps = site_pdf.timestamp[site_pdf.demand_kwh <= 0.8 * row.median_kwh]
        expected_event = (
            (True, low_timestamps.min(), low_timestamps.max())
            if len(low_timestamps) >= 48
            else (False, None, None)
        )
        assert (row.demand_rows, row.low_rows) == (len(site_pdf), len(low_timestamps))
        assert (row.has_event, row.start_ts, row.end_ts) == expected_event


def test_margins_are_within_rank_error(readings):
    non_null_pdf = to_sorted_pandas(readings.rows).dropna(subset="demand_kwh")
    hourly_means = non_null_pdf.groupby(
        ["site_id", non_null_pdf.timestamp.dt.hour]
    ).demand_kwh.transform("mean")
    results = approx_margins(readings).collect()
    assert [(row.level_percent, row.residual_rows) for row in results] == [
        (p, len(non_null_pdf)) for p in (50, 80, 90, 98)
    ]
    for row in results:
        _assert_near_rank(
            row.margin_kwh,
            (non_null_pdf.demand_kwh - hourly_means).abs(),
            row.level_percent / 100,
            0.001,
        )


def test_margins_are_zero_for_empty_input(spark):
    assert [row[1:] for row in approx_margins(make_panel(spark, [])).collect()] == [
        (0, 0.0)
    ] * 4


def test_fleet_profile_handles_all_null_measure(spark):
    profile_df = approx_fleet_profile(
        make_df(spark, [make_reading("a", 0, None)])
    ).where("measure = 'demand_kwh'")
    assert profile_df.first()[2:] == (0, 1, 0, None, None, None)


def test_fleet_profile_has_exact_counts_and_quantiles_within_rank_error(spark):
    raw_df = conform_to_schema(make_df(spark, odd_fleet.history()))
    keyed_pdf = to_sorted_pandas(raw_df).dropna(subset=READING_KEY)
    readings_by_date = dict(list(keyed_pdf.groupby(keyed_pdf.timestamp.dt.date)))
    results = approx_fleet_profile(raw_df).collect()
    assert len(results) == len(readings_by_date) * len(MEASURES)
    for row in results:
        day_pdf = readings_by_date[row.reading_date]
        non_null_pdf = day_pdf.dropna(subset=row.measure)
        assert (row.value_rows, row.missing_rows) == (
            len(non_null_pdf),
            len(day_pdf) - len(non_null_pdf),
        )
        assert row.site_count == non_null_pdf.site_id.nunique()
        for estimate, quantile in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            _assert_near_rank(estimate, non_null_pdf[row.measure], quantile, 0.01)
