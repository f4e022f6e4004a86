import pytest

from tests.builders import at, collect_by_site, collect_column, make_df, hourly, save
from tests.comparison import get_formatted_plan
from wattmend.errors import InvalidInput
from wattmend.operators.evaluation import get_actuals_for_period, score_forecasts
from wattmend.operators.routing import Router
from wattmend.schemas import PREDICTION_COLUMNS, ISSUED_FORECAST_SCHEMA
from wattmend.sources.telemetry import read_deliveries


def _make_forecast_df(spark, *points):
    rows = [
        {
            "site_id": site,
            "timestamp": at(hour),
            **dict(zip(PREDICTION_COLUMNS, values)),
        }
        for site, hour, *values in points
    ]
    return make_df(spark, rows, ISSUED_FORECAST_SCHEMA)


def test_both_routing_thresholds_are_inclusive(spark):
    scores = spark.sql(
        """SELECT * FROM VALUES ('large', 0.85D, 0D), ('volatile', 0D, 0.8D), ('neither', 0.849D, 0.799D)
           AS t(site_id, business_impact_score, volatility_score)"""
    )
    tiers = collect_by_site(Router().assign(scores), "assigned_tier")
    assert tiers == {
        "large": "heavyweight",
        "volatile": "heavyweight",
        "neither": "lightweight",
    }


def test_computes_metrics_for_two_forecasts(spark):
    forecasts_df = _make_forecast_df(
        spark, ("a", 0, 12.0, 9.0, 13.0), ("a", 1, 18.0, 17.0, 22.0)
    )
    scores = (
        score_forecasts(forecasts_df, make_df(spark, hourly("a", [10.0, 20.0])))
        .first()
        .asDict()
    )
    assert scores == pytest.approx(
        {"rows_scored": 2, "mae": 2, "rmse": 2, "mape": 0.15, "coverage_90": 1}
    )


def test_forecast_period_filter_is_pushed_down_to_history_scan(spark, tmp_path):
    history = read_deliveries(
        spark, save(hourly("a", range(100)), tmp_path / "history.parquet")
    )
    actuals = get_actuals_for_period(
        _make_forecast_df(spark, ("a", 40), ("b", 42)), history
    )
    assert collect_column(actuals, "demand_kwh") == [40, 41, 42]
    assert "GreaterThanOrEqual(timestamp" in get_formatted_plan(actuals)


def test_scoring_handles_zero_and_null_actuals(spark):
    forecasts_df = _make_forecast_df(
        spark, *(("a", hour, 2.0, 0.0, 4.0) for hour in range(3))
    )
    scores = (
        score_forecasts(forecasts_df, make_df(spark, hourly("a", [0.0, None, 4.0])))
        .first()
        .asDict()
    )
    assert scores == pytest.approx(
        {"rows_scored": 3, "mae": 2, "rmse": 2, "mape": 0.5, "coverage_90": 2 / 3}
    )


@pytest.mark.parametrize(
    ("points", "issue"),
    [([], "no forecasts"), ([("b", 0, 1.0)], "no forecast matches")],
)
def test_scoring_raises_without_matching_forecasts(spark, points, issue):
    with pytest.raises(InvalidInput, match=issue):
        score_forecasts(
            _make_forecast_df(spark, *points), make_df(spark, hourly("a", [1.0]))
        )
