"""Baseline forecaster that predicts each site's mean demand by hour of day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.functions.clock import hour_of_day, reading_date
from wattmend.functions.values import alias_columns
from wattmend.models.bands import compute_error_margin, margin_band, proportional_band
from wattmend.operators.evaluation import metrics
from wattmend.operators.future import (
    collect_hourly_map,
    build_future_grid,
    get_last_timestamps,
)
from wattmend.operators.holdout import TimeSplit
from wattmend.panel import Panel
from wattmend.schemas import DEMAND_COLUMNS, FORECAST_COLUMNS, READING_KEY
from wattmend.sources.scratch import stage

_KWH_AT_HOUR_SQL = "coalesce(kwh_by_hour[hour(timestamp)], 0)"


@dataclass(frozen=True)
class DailyProfileModel:
    """Predicts from a ``profile`` table of ``site_id``, ``hour`` and ``kwh``, defaulting to 0 for missing values."""

    profile: DataFrame

    def predict(self, readings: Panel, horizon_hours: int) -> DataFrame:
        return self._forecast(get_last_timestamps(readings), horizon_hours).select(
            *FORECAST_COLUMNS
        )

    def predict_each(self, origins_df: DataFrame) -> DataFrame:
        """Forecast from each row of ``site_id``, ``last_ts`` and ``horizon_hours``, preserving its other columns."""
        return self._forecast(origins_df, "horizon_hours")

    def _forecast(self, origins_df: DataFrame, horizon_hours: int | str) -> DataFrame:
        sites_df = origins_df.join(
            collect_hourly_map(self.profile, "kwh", "kwh_by_hour"), "site_id", "left"
        )
        grid_df = build_future_grid(sites_df, horizon_hours)
        return grid_df.select("*", *proportional_band(F.expr(_KWH_AT_HOUR_SQL))).drop(
            "kwh_by_hour"
        )

    def backtest(self, readings: Panel, is_target: Column) -> DataFrame:
        targets = readings.where(is_target).join(
            collect_hourly_map(self.profile, "kwh", "kwh_by_hour")
        )
        return targets.rows.select(
            *DEMAND_COLUMNS, *proportional_band(F.expr(_KWH_AT_HOUR_SQL))
        )


def compute_hourly_means(readings: Panel) -> DataFrame:
    """Compute ``mean_kwh`` and ``demand_rows`` for each site and hour of day with non-null demand."""
    aggregations = {
        "mean_kwh": F.avg("demand_kwh"),
        "demand_rows": F.count("demand_kwh"),
    }
    return readings.aggregate(aggregations, hour_of_day().alias("hour")).where(
        "demand_rows > 0"
    )


@dataclass(frozen=True)
class HourlyMeanForecaster:
    name = "hourly_mean"
    columns = DEMAND_COLUMNS

    def fit(self, readings: Panel) -> DailyProfileModel:
        return DailyProfileModel(
            compute_hourly_means(readings).selectExpr(
                "site_id", "hour", "mean_kwh AS kwh"
            )
        )


def backtest_with_margin(split: TimeSplit) -> DataFrame:
    """Backtest the baseline on the holdout set, with intervals from its training error, not a fixed percentage."""
    flagged_readings = split.readings.with_columns({"is_held_out": split.is_held_out})
    training_mean = F.expr("avg(IF(is_held_out, NULL, demand_kwh))")
    fitted_df = flagged_readings.with_aggregates(
        {"mean_kwh": training_mean}, per="hour"
    ).rows
    fitted_df = stage(
        fitted_df.selectExpr(
            *DEMAND_COLUMNS, "is_held_out", "coalesce(mean_kwh, 0) AS fitted_kwh"
        ),
        "fitted",
    )
    margin = compute_error_margin(fitted_df.where("NOT is_held_out"))
    band_cols = margin_band(F.col("fitted_kwh"), margin)
    return fitted_df.where("is_held_out").select(
        *READING_KEY, *band_cols, F.lit(margin).alias("margin_kwh")
    )


def rolling_origin_backtest(readings: Panel) -> DataFrame:
    """Evaluate the baseline on each date, fitting on earlier dates only.

    Running totals per site and hour of day compute all of these fits in a single pass.
    """
    with_first_date = readings.with_aggregates({"first_date": F.min(reading_date())})
    with_totals = with_first_date.with_earlier_totals(
        {"kwh": F.col("demand_kwh"), "known": F.expr("int(demand_kwh IS NOT NULL)")}
    )
    predictions_df = with_totals.rows.where("date > first_date").select(
        "site_id",
        "date",
        "demand_kwh",
        *proportional_band(F.expr("coalesce(try_divide(kwh, known), 0)")),
    )
    by_date = predictions_df.groupBy(F.col("date").alias("test_date"))
    return by_date.agg(
        F.count_distinct("site_id").alias("site_count"), *alias_columns(metrics())
    )
