"""Forecast evaluation against actual demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.errors import InvalidInput
from wattmend.functions.clock import hours_between
from wattmend.functions.values import finite_or_null, alias_columns
from wattmend.panel import HAS_KEY, row_version
from wattmend.scaling.joins import keep_newest
from wattmend.schemas import (
    PREDICTION_COLUMNS,
    DEMAND_COLUMNS,
    READING_KEY,
    QUANTILE_PERCENTS,
)
from wattmend.sources.scratch import stage
from wattmend.sources.telemetry import filter_by_time_range

# Deduplication keys for forecast points: within a run, or per provider across all runs.
RUN_KEY = ("provider", "site_id", "issued_at")
RUN_POINT_KEY = (*RUN_KEY, "timestamp")
PROVIDER_POINT_KEY = ("provider", *READING_KEY)

_ERROR_EXPR = "(prediction_kwh - demand_kwh)"
_IS_COVERED_EXPR = "(lower_kwh <= demand_kwh AND demand_kwh <= upper_kwh) IS TRUE"


def clean_points(forecasts: DataFrame) -> DataFrame:
    """Replace non-finite values in the prediction columns with null."""
    return forecasts.withColumns(
        {name: finite_or_null(name) for name in PREDICTION_COLUMNS}
    )


def get_latest_points(forecasts: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest forecast point per key.

    Keys whose latest prediction is null or non-finite are dropped, with no fallback to an older point.
    """
    latest = keep_newest(
        clean_points(forecasts.select(*key_columns, *PREDICTION_COLUMNS, "point_id")),
        key_columns,
        "point_id",
    )
    return latest.where("prediction_kwh IS NOT NULL").drop("point_id")


def get_actuals_for_period(forecasts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return the latest demand per site and timestamp from raw telemetry, over the time range of ``forecasts``.

    The time filter is pushed down to the scan, so scoring last week's forecasts does not read years of history.
    """
    min_ts, max_ts = forecasts.selectExpr("min(timestamp)", "max(timestamp)").first()
    filtered = filter_by_time_range(telemetry.where(HAS_KEY), min_ts, max_ts)
    return keep_newest(
        filtered.select(*DEMAND_COLUMNS, row_version(telemetry).alias("version")),
        READING_KEY,
        "version",
    ).drop("version")


def metrics() -> dict[str, Column]:
    """Return the metric aggregations for rows with ``demand_kwh`` and a forecast.

    A null actual counts as scored and as outside the prediction interval, but is excluded from the error
    metrics. MAPE is a fraction and skips zero actuals. ``coverage_90`` uses the interval supplied by the
    forecaster, regardless of its nominal level.
    """
    return {
        "rows_scored": F.count("*"),
        "mae": F.expr(f"avg(abs({_ERROR_EXPR}))"),
        "rmse": F.expr(f"sqrt(avg({_ERROR_EXPR} * {_ERROR_EXPR}))"),
        "mape": F.expr(f"avg(abs(try_divide({_ERROR_EXPR}, demand_kwh)))"),
        "coverage_90": F.expr(f"avg(double({_IS_COVERED_EXPR}))"),
    }


def join_actuals(points: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner join forecast points to actual demand, and add ``error_kwh`` and ``is_covered``."""
    joined = points.join(actuals.select(*DEMAND_COLUMNS), list(READING_KEY))
    return joined.withColumns(
        {"error_kwh": F.expr(_ERROR_EXPR), "is_covered": F.expr(_IS_COVERED_EXPR)}
    )


def align_forecasts(points: DataFrame, actuals: DataFrame) -> DataFrame:
    """Stage the result of :func:`join_actuals`, raising ``InvalidInput`` if it is empty."""
    return _require_matches(stage(join_actuals(points, actuals), "aligned"), points)


def score_forecasts(
    points: DataFrame, actuals: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`metrics` across all sites, grouped by the ``per`` columns.

    Raises ``InvalidInput`` if there is nothing to score.
    """
    scores = join_actuals(points, actuals).groupBy(*per).agg(*alias_columns(metrics()))
    return _require_matches(stage(scores.where("rows_scored > 0"), "scores"), points)


def _require_matches(result: DataFrame, points: DataFrame) -> DataFrame:
    if result.isEmpty():
        raise InvalidInput(
            [
                (
                    "there are no forecasts"
                    if points.isEmpty()
                    else "no forecast matches a reading"
                )
            ]
        )
    return result


def error_by_lead_time(points: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute metrics and bias per provider and lead time (hours from issue to target, rounded up)."""
    lead_hours = (
        F.ceil(hours_between(F.col("issued_at"), F.col("timestamp")))
        .cast("bigint")
        .alias("lead_hours")
    )
    grouped = join_actuals(points, actuals).groupBy("provider", lead_hours)
    return grouped.agg(*alias_columns(metrics()), F.avg("error_kwh").alias("bias_kwh"))


def get_latest_quantiles(forecasts: DataFrame) -> DataFrame:
    """Return the latest quantile forecast per site and hour, dropping it unless every level has a finite value."""
    latest = keep_newest(
        forecasts.select(*READING_KEY, "quantiles_kwh", "output_id"),
        READING_KEY,
        "output_id",
    )
    all_finite = "forall(quantiles_kwh, value -> abs(value) < double('Infinity'))"
    return latest.where(
        f"size(quantiles_kwh) = {len(QUANTILE_PERCENTS)} AND {all_finite}"
    ).drop("output_id")


def _quantile_expr(percent: int) -> str:
    return f"quantiles_kwh[{QUANTILE_PERCENTS.index(percent)}]"


def quantile_band() -> dict[str, Column]:
    """Return columns for the point forecast (median) and interval (0.1 to 0.9 quantile) of ``quantiles_kwh``."""
    return {
        "prediction_kwh": F.expr(_quantile_expr(50)),
        "lower_kwh": F.expr(f"greatest({_quantile_expr(10)}, 0D)"),
        "upper_kwh": F.expr(f"greatest({_quantile_expr(90)}, {_quantile_expr(10)})"),
    }


def quantiles_to_points(quantiles: DataFrame) -> DataFrame:
    """Convert raw quantiles to forecast points without sorting them, and flag quantile crossing."""
    crossing_conditions = [
        f"{_quantile_expr(upper)} < {_quantile_expr(lower)}"
        for lower, upper in zip(QUANTILE_PERCENTS, QUANTILE_PERCENTS[1:])
    ]
    return quantiles.select(
        *READING_KEY,
        *alias_columns(quantile_band()),
        F.expr(" OR ".join(crossing_conditions)).alias("is_crossed"),
    )


def calibrate_quantiles(quantiles: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute, per quantile level, the share of actuals at or below the quantile and the mean pinball loss."""

    def build_metrics_expr(percent: int) -> str:
        residual = f"(demand_kwh - {_quantile_expr(percent)})"
        level = f"{percent / 100}D"
        return f"""struct(
            {percent} AS level_percent,
            count(*) AS rows_scored,
            avg(double(demand_kwh <= {_quantile_expr(percent)})) AS share_below,
            avg(greatest({level} * {residual}, ({level} - 1) * {residual})) AS pinball_loss)"""

    joined = quantiles.join(
        actuals.select(*DEMAND_COLUMNS).where("demand_kwh IS NOT NULL"),
        list(READING_KEY),
    )
    metrics_exprs = ", ".join(
        build_metrics_expr(percent) for percent in QUANTILE_PERCENTS
    )
    return joined.selectExpr(f"array({metrics_exprs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
