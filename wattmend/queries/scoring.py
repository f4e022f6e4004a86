"""Queries that score external forecasts against actual demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattmend.operators import evaluation
from wattmend.operators.evaluation import (
    PROVIDER_POINT_KEY,
    RUN_POINT_KEY,
    get_latest_points,
    get_latest_quantiles,
)
from wattmend.queries import fragments as sql
from wattmend.queries import inputs
from wattmend.schemas import PREDICTION_COLUMNS

MATCHED_POINTS_SQL = f"{sql.points('provider, site_id, timestamp')} JOIN {sql.READINGS} USING (site_id, timestamp)"

_QUANTILES_SQL = f"""(SELECT site_id, timestamp, quantiles_kwh AS q
    FROM {sql.latest_per_key("issued_quantiles", "site_id, timestamp", "output_id")}
    WHERE len(q) = 7 AND len(list_filter(q, lambda kwh: isfinite(kwh))) = 7)"""


def _load_points_and_actuals(
    spark: SparkSession, data_dir: str, dedup_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    forecasts = inputs.table(spark, data_dir, inputs.FORECASTS)
    return get_latest_points(forecasts, dedup_key), evaluation.get_actuals_for_period(
        forecasts, inputs.deliveries(spark, data_dir)
    )


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each provider's forecast points to actual demand, adding the error and an interval coverage flag."""
    points, actuals = _load_points_and_actuals(spark, data_dir, PROVIDER_POINT_KEY)
    aligned = evaluation.align_forecasts(points, actuals)
    return aligned.select(
        *PROVIDER_POINT_KEY,
        "demand_kwh",
        *PREDICTION_COLUMNS,
        "error_kwh",
        "is_covered",
    )


ALIGN_FORECASTS_SQL = f"""
SELECT provider, site_id, timestamp, demand_kwh, prediction_kwh, lower_kwh, upper_kwh,
       prediction_kwh - demand_kwh AS error_kwh,
       coalesce(demand_kwh BETWEEN lower_kwh AND upper_kwh, false) AS is_covered
FROM {MATCHED_POINTS_SQL}"""


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and prediction interval coverage per provider."""
    points, actuals = _load_points_and_actuals(spark, data_dir, PROVIDER_POINT_KEY)
    return evaluation.score_forecasts(points, actuals, per=["provider"])


SCORE_FORECASTS_SQL = (
    f"SELECT provider, {sql.METRICS} FROM {MATCHED_POINTS_SQL} GROUP BY provider"
)


def error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error, bias and coverage per provider and lead time (hours from issue to target)."""
    points, actuals = _load_points_and_actuals(spark, data_dir, RUN_POINT_KEY)
    return evaluation.error_by_lead_time(points, actuals)


ERROR_BY_LEAD_TIME_SQL = f"""
SELECT provider, ceil((epoch_us(timestamp) - epoch_us(issued_at)) / 3600e6)::bigint AS lead_hours, {sql.METRICS},
       avg(prediction_kwh - demand_kwh) AS bias_kwh
FROM {sql.points("provider, site_id, issued_at, timestamp")} JOIN {sql.READINGS} USING (site_id, timestamp)
GROUP BY ALL"""


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert an external model's seven quantiles to point forecasts with intervals, flagging quantile crossing."""
    return evaluation.quantiles_to_points(
        get_latest_quantiles(inputs.table(spark, data_dir, inputs.QUANTILES))
    )


QUANTILE_SCORE_SQL = f"""
SELECT site_id, timestamp, q[4] AS prediction_kwh, greatest(q[2], 0) AS lower_kwh, greatest(q[6], q[2]) AS upper_kwh,
       q <> list_sort(q) AS is_crossed
FROM {_QUANTILES_SQL}"""


def quantile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pinball loss and the share of actuals at or below each quantile of the external model."""
    quantile_forecasts = inputs.table(spark, data_dir, inputs.QUANTILES)
    actuals = evaluation.get_actuals_for_period(
        quantile_forecasts, inputs.deliveries(spark, data_dir)
    )
    return evaluation.calibrate_quantiles(
        get_latest_quantiles(quantile_forecasts), actuals
    )


QUANTILE_CALIBRATION_SQL = f"""
SELECT level_percent, count(miss) AS rows_scored, avg((miss <= 0)::int) AS share_below,
       avg(miss * (level_percent / 100 - (miss < 0)::int)) AS pinball_loss
FROM (SELECT unnest([2, 10, 25, 50, 75, 90, 98]) AS level_percent, unnest(range(7)) AS slot)
LEFT JOIN (SELECT demand_kwh - unnest(q) AS miss, unnest(range(7)) AS slot
           FROM {_QUANTILES_SQL} JOIN {sql.READINGS} USING (site_id, timestamp)) USING (slot)
GROUP BY level_percent"""
