"""Simple ready-to-use models that also serve as examples for writing a custom forecaster or explainer."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.functions.clock import calendar_columns, hour_of_day
from wattmend.models.bands import proportional_band
from wattmend.models.baseline import DailyProfileModel
from wattmend.operators.future import (
    collect_hourly_map,
    build_future_grid,
    get_last_timestamps,
)
from wattmend.panel import Panel
from wattmend.schemas import DEMAND_COLUMNS, READING_KEY


@dataclass(frozen=True)
class LastSeenForecaster:
    """Seasonal naive forecaster that repeats each site's latest non-null demand for each hour of day."""

    name = "last_seen"
    columns = DEMAND_COLUMNS

    def fit(self, readings: Panel) -> DailyProfileModel:
        latest_aggs = {
            "kwh": F.expr("max_by(demand_kwh, IF(demand_kwh IS NULL, NULL, timestamp))")
        }
        return DailyProfileModel(
            readings.aggregate(latest_aggs, hour_of_day().alias("hour"))
        )


@dataclass(frozen=True)
class TemperatureRegressionForecaster:
    """Fits a per-site linear regression of demand on temperature, falling back to the site's mean demand."""

    name = "temperature_line"
    columns = (*DEMAND_COLUMNS, "temperature_c")

    def fit(self, readings: Panel) -> TemperatureRegressionModel:
        paired_temperature = "IF(demand_kwh IS NULL, NULL, temperature_c)"
        return TemperatureRegressionModel(
            readings.aggregate(
                {
                    "has_line": F.expr(
                        f"min({paired_temperature}) < max({paired_temperature})"
                    ),
                    "slope": F.regr_slope("demand_kwh", "temperature_c"),
                    "intercept": F.regr_intercept("demand_kwh", "temperature_c"),
                    "mean_kwh": F.avg("demand_kwh"),
                }
            )
        )


@dataclass(frozen=True)
class TemperatureRegressionModel:
    lines: DataFrame

    def predict(self, readings: Panel, horizon_hours: int) -> DataFrame:
        """Forecast demand, assuming the site's median temperature for each hour of day."""
        median_temps_df = collect_hourly_map(
            readings.medians({"degrees": F.col("temperature_c")}, per="hour"),
            "degrees",
            "usual",
        )
        sites_df = (
            get_last_timestamps(readings)
            .join(median_temps_df, "site_id")
            .join(self.lines, "site_id")
        )
        future_df = build_future_grid(sites_df, horizon_hours).withColumn(
            "temperature_c", F.expr("usual[hour(timestamp)]")
        )
        return future_df.select(*READING_KEY, "step", *self._outputs())

    def backtest(self, readings: Panel, is_target: Column) -> DataFrame:
        return (
            readings.where(is_target)
            .join(self.lines, "inner")
            .rows.select(*DEMAND_COLUMNS, *self._outputs())
        )

    @staticmethod
    def _outputs() -> list[Column]:
        linear_prediction = F.expr(
            "IF(has_line, intercept + slope * temperature_c, NULL)"
        )
        prediction = F.greatest(F.coalesce(linear_prediction, "mean_kwh"), F.lit(0.0))
        return [
            linear_prediction.isNotNull().alias("used_line"),
            *proportional_band(prediction),
        ]


def seasonal_blend(features: pd.DataFrame) -> pd.Series:
    """One-step model for :func:`wattmend.models.rollout.roll_lag_model`, weighted toward the previous day's demand."""
    return (
        0.1 * features["lag_1"]
        + 0.8 * features["lag_24"]
        + 0.1 * features["rolling_mean_24"]
    )


def _known_demand_with_calendar(readings: Panel) -> Panel:
    return readings.where("demand_kwh IS NOT NULL").with_columns(calendar_columns())


@dataclass(frozen=True)
class CalendarExplainer:
    """Decomposes a site's latest non-null demand into site level, hour effect, weekend effect and residual."""

    columns = DEMAND_COLUMNS

    def fit(self, readings: Panel) -> CalendarEffects:
        total_aggs = {"kwh": F.sum("demand_kwh"), "rows": F.count("*")}
        return CalendarEffects(
            _known_demand_with_calendar(readings).aggregate(
                total_aggs, "hour", "is_weekend"
            )
        )


@dataclass(frozen=True)
class CalendarEffects:
    """Fitted calendar explainer. ``cells`` holds demand totals by site, hour of day and weekend flag."""

    cells: DataFrame

    def explain(self, readings: Panel) -> DataFrame:
        latest_aggs = {
            f"latest_{name}": F.max_by(name, "timestamp")
            for name in ("demand_kwh", "hour", "is_weekend")
        }
        latest_df = _known_demand_with_calendar(readings).aggregate(
            {"timestamp": F.max("timestamp"), **latest_aggs}
        )

        def mean_where(condition: str) -> str:
            return f"sum(kwh) FILTER (WHERE {condition}) / sum(rows) FILTER (WHERE {condition})"

        site_mean = mean_where("true")
        hour_mean = mean_where("hour = latest_hour")
        hour_day_type_mean = mean_where(
            "hour = latest_hour AND is_weekend = latest_is_weekend"
        )
        grouped = self.cells.join(latest_df, "site_id").groupBy(
            "site_id", "timestamp", "latest_demand_kwh"
        )
        return grouped.agg(
            F.expr(f"{site_mean} AS level"),
            F.expr(f"coalesce({hour_mean}, {site_mean}) AS at_hour"),
            F.expr(
                f"coalesce({hour_day_type_mean}, {hour_mean}, {site_mean}) AS on_such_days"
            ),
        ).selectExpr(
            "site_id",
            "timestamp",
            """stack(4, 'site_level', level, 'hour', at_hour - level, 'is_weekend', on_such_days - at_hour,
                        'residual', latest_demand_kwh - on_such_days) AS (feature, contribution)""",
        )
