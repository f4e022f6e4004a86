"""Tests common to all trained forecasters, on a small fleet with one skewed site and several edge-case sites."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import at, make_daily_cycle, hourly, to_sorted_pandas, make_panel
from tests.sessions import create_session
from wattmend.errors import InsufficientHistoryError
from wattmend.models.boosted import BoostedForecaster
from wattmend.models.quantile import LinearQuantiles, QuantileForecaster
from wattmend.models.sequence import HistorySettings, SequenceModel
from wattmend.operators.holdout import split_by_time

HOURS = 336
HEALTHY_SITE_LEVELS = {"small": 10, "medium": 60, "large": 200, "huge": 400}


def _make_fleet_readings():
    rows = [
        row
        for seed, site in enumerate(HEALTHY_SITE_LEVELS)
        for row in make_daily_cycle(site, HEALTHY_SITE_LEVELS[site], range(HOURS), seed)
    ]
    for row in rows[::53]:
        row.update(demand_kwh=None, temperature_c=float("nan"), tariff_code=None)
    return [
        *rows,
        *make_daily_cycle(
            "by day", 50, [hour for hour in range(HOURS) if 6 <= hour % 24 < 18]
        ),
        *hourly("stuck", [7.0] * 40),
        *hourly("short", [5.0] * 28 + [None]),
        *hourly("silent", [None] * 40),
        *hourly("late", [8.0] * 5, first_hour=HOURS - 5, tariff_code="NEW"),
    ]


@pytest.fixture(scope="module")
def session(spark):
    return create_session(spark, "crowded")


@pytest.fixture(scope="module")
def split(session):
    return split_by_time(make_panel(session, _make_fleet_readings()).stored())


def test_sequence_model_raises_when_no_site_has_enough_history(spark):
    with pytest.raises(InsufficientHistoryError):
        QuantileForecaster().fit(make_panel(spark, hourly("a", [1.0] * 29 + [None])))


def test_fit_predict_and_reload_with_week_lookback_and_site_and_time_features(
    split, tmp_path
):
    model = QuantileForecaster(
        history=HistorySettings(168, time_index=True, site_identity=True)
    ).fit(split.train)
    encoder_lengths = (
        to_sorted_pandas(model.backtest_quantiles(split.readings, split.is_held_out))
        .groupby("site_id")
        .encoder_length
    )
    assert encoder_lengths.agg(list).to_dict() == {
        "by day": list(range(156, 168))
    } | dict.fromkeys(HEALTHY_SITE_LEVELS, [168] * 24)
    assert (
        len({row.effect_q50 for row in model.inputs.accepted.collect()})
        == len(HEALTHY_SITE_LEVELS) + 2
    )

    forecast = to_sorted_pandas(model.predict(split.train, 24))
    mean_predictions = forecast.groupby("site_id").prediction_kwh.mean()[
        list(HEALTHY_SITE_LEVELS)
    ]
    np.testing.assert_allclose(
        mean_predictions, list(HEALTHY_SITE_LEVELS.values()), rtol=0.05
    )
    model.save(str(tmp_path))
    loaded_model = SequenceModel.load(
        split.readings.spark, str(tmp_path), LinearQuantiles
    )
    assert loaded_model.inputs.period.first == at(0)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(loaded_model.predict(split.train, 24)),
        forecast,
        check_exact=True,
    )


def test_backtest_keeps_only_target_rows_and_their_lookback_windows(split):
    backtest_readings = split.readings.with_columns(
        {"is_target": split.is_held_out}
    ).up_to("is_target", 48)
    row_counts = dict(backtest_readings.rows.groupBy("site_id").count().collect())
    assert row_counts == dict.fromkeys(HEALTHY_SITE_LEVELS, 24 + 48) | {
        "by day": 12 + 48,
        "late": 5,
    }
