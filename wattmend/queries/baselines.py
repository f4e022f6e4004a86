"""Forecasts and backtests with the hourly-mean baseline and with user-supplied models."""

from pyspark.sql import DataFrame, SparkSession

from wattmend.models import baseline, simple
from wattmend.models.baseline import HourlyMeanForecaster
from wattmend.models.rollout import roll_lag_model
from wattmend.models.tiers import Tiers
from wattmend.operators.future import DEFAULT_HORIZON_HOURS, MAX_HORIZON_HOURS
from wattmend.operators.holdout import split_holdout
from wattmend.operators.routing import Router, score_sites
from wattmend.queries import fragments as sql
from wattmend.queries import inputs
from wattmend.schemas import PREDICTION_COLUMNS, DEMAND_COLUMNS, READING_KEY

_SIMPLE_TIERS = Tiers(
    heavyweight=simple.LastSeenForecaster(), lightweight=HourlyMeanForecaster()
)


def baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model: mean demand per site and hour of day."""
    return baseline.compute_hourly_means(inputs.readings(spark, data_dir))


BASELINE_FIT_SQL = f"FROM {sql.hourly_means(sql.READINGS)}"


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's next 24 hours using its mean demand for each hour of day."""
    readings = inputs.materialize_readings(spark, data_dir, DEMAND_COLUMNS)
    return HourlyMeanForecaster().fit(readings).predict(readings, DEFAULT_HORIZON_HOURS)


BASELINE_FORECAST_SQL = (
    f"SELECT *, {sql.FIXED_BAND} FROM {sql.baseline_points(sql.READINGS)}"
)


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on the last 24 hours, training on all earlier readings."""
    split = split_holdout(inputs.readings(spark, data_dir))
    return (
        HourlyMeanForecaster()
        .fit(split.train)
        .backtest(split.readings, split.is_held_out)
    )


BASELINE_BACKTEST_SQL = f"""
SELECT site_id, timestamp, demand_kwh, {sql.TRAINING_MEAN} AS prediction_kwh, {sql.FIXED_BAND}
FROM {sql.with_cutoff(sql.READINGS)} QUALIFY NOT is_train"""


def residual_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on the last 24 hours, using the 0.9 quantile of absolute training error as the margin."""
    return baseline.backtest_with_margin(
        split_holdout(inputs.readings(spark, data_dir))
    )


RESIDUAL_INTERVAL_SQL = f"""
SELECT site_id, timestamp, greatest(fitted, 0) AS prediction_kwh, greatest(prediction_kwh - margin_kwh, 0) AS lower_kwh,
       prediction_kwh + margin_kwh AS upper_kwh, margin_kwh
FROM (SELECT *, coalesce(quantile_cont(abs(fitted - demand_kwh), 0.9) FILTER (is_train) OVER (), 0) AS margin_kwh
      FROM (SELECT *, {sql.TRAINING_MEAN} AS fitted FROM {sql.with_cutoff(sql.READINGS)}))
WHERE NOT is_train"""


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's accuracy for each date in the history, training on all earlier dates."""
    return baseline.rolling_origin_backtest(inputs.readings(spark, data_dir))


ROLLING_ORIGIN_BACKTEST_SQL = f"""
SELECT test_date, count(DISTINCT site_id) AS site_count, {sql.METRICS}
FROM (SELECT *, coalesce(avg(demand_kwh) OVER earlier, 0) AS prediction_kwh, {sql.FIXED_BAND}
      FROM (SELECT *, timestamp::date AS test_date FROM {sql.READINGS})
      WINDOW earlier AS (PARTITION BY site_id, hour(timestamp) ORDER BY test_date
                         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
      QUALIFY test_date > min(test_date) OVER (PARTITION BY site_id))
GROUP BY test_date"""


def routed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's next 24 hours with its tier's model. Planners' preferred tiers override the scores."""
    readings = inputs.materialize_readings(spark, data_dir, DEMAND_COLUMNS)
    site_tiers = Router().assign(
        score_sites(readings), inputs.table(spark, data_dir, inputs.PROFILES)
    )
    predictions = _SIMPLE_TIERS.fit(readings).predict(
        readings, site_tiers, DEFAULT_HORIZON_HOURS
    )
    return predictions.select(
        *READING_KEY, "step", "assigned_tier", "model", *PREDICTION_COLUMNS
    )


def _routed_predictions_sql(training: str, targets: str, extra_column: str) -> str:
    return f"""
    WITH training AS MATERIALIZED {training},
    tiers AS (SELECT site_id, coalesce(nullif(preferred_model_tier, 'auto'), assigned_tier) AS tier
              FROM {sql.scores("training")} LEFT JOIN {sql.PROFILES} USING (site_id)),
    seen AS (SELECT site_id, hour(timestamp) AS hour, arg_max(demand_kwh, timestamp) AS last_kwh,
                    avg(demand_kwh) AS mean_kwh
             FROM training WHERE demand_kwh IS NOT NULL GROUP BY ALL)
    SELECT site_id, timestamp, {extra_column}, tier AS assigned_tier,
           if(tier = 'heavyweight', 'last_seen', 'hourly_mean') AS model,
           coalesce(if(tier = 'heavyweight', last_kwh, mean_kwh), 0) AS prediction_kwh, {sql.FIXED_BAND}
    FROM (SELECT *, hour(timestamp) AS hour FROM {targets})
    JOIN tiers USING (site_id) LEFT JOIN seen USING (site_id, hour)"""


ROUTED_FORECAST_SQL = _routed_predictions_sql(
    sql.READINGS, sql.future("training"), "step"
)


def routed_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each site's tier model on the last 24 hours, routing and training on all earlier readings."""
    split = split_holdout(inputs.materialize_readings(spark, data_dir, DEMAND_COLUMNS))
    site_tiers = Router().assign(
        score_sites(split.train), inputs.table(spark, data_dir, inputs.PROFILES)
    )
    predictions = _SIMPLE_TIERS.fit(split.train).backtest(
        split.readings, site_tiers, split.is_held_out
    )
    return predictions.select(
        *DEMAND_COLUMNS, "assigned_tier", "model", *PREDICTION_COLUMNS
    )


ROUTED_BACKTEST_SQL = _routed_predictions_sql(
    f"(FROM {sql.with_cutoff(sql.READINGS)} WHERE is_train)",
    f"(FROM {sql.with_cutoff(sql.READINGS)} WHERE NOT is_train)",
    "demand_kwh",
)


def custom_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a custom model, a per-site linear regression of demand on temperature, on the last 24 hours."""
    forecaster = simple.TemperatureRegressionForecaster()
    split = split_holdout(
        inputs.materialize_readings(spark, data_dir, forecaster.columns)
    )
    return (
        forecaster.fit(split.train)
        .backtest(split.readings, split.is_held_out)
        .drop("demand_kwh")
    )


CUSTOM_FORECASTER_SQL = f"""
WITH sides AS MATERIALIZED {sql.with_cutoff(sql.READINGS)}
SELECT site_id, timestamp, has_line AND temperature_c IS NOT NULL AS used_line,
       greatest(if(used_line, intercept + slope * temperature_c, mean_kwh), 0) AS prediction_kwh, {sql.FIXED_BAND}
FROM sides
JOIN (SELECT site_id, count(DISTINCT temperature_c) FILTER (demand_kwh IS NOT NULL) >= 2 AS has_line,
             regr_slope(demand_kwh, temperature_c) AS slope, regr_intercept(demand_kwh, temperature_c) AS intercept,
             coalesce(avg(demand_kwh), 0) AS mean_kwh
      FROM sides WHERE is_train GROUP BY site_id) USING (site_id)
WHERE NOT is_train"""


def custom_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week recursively with a custom one-step lag model, feeding each prediction into the next step."""
    return roll_lag_model(
        inputs.readings(spark, data_dir), simple.seasonal_blend, MAX_HORIZON_HOURS
    )


CUSTOM_MODEL_ROLLOUT_SQL = f"""
WITH RECURSIVE rolled(site_id, timestamp, step, typical, series) AS (
    SELECT site_id, max(timestamp), 0, coalesce(median(demand_kwh), 0), list(demand_kwh ORDER BY timestamp DESC)[:24]
    FROM {sql.READINGS} GROUP BY site_id
    UNION ALL
    SELECT site_id, timestamp + INTERVAL 1 HOUR, step + 1, typical,
           list_prepend(greatest(0.1::double * lag_1 + 0.8::double * lag_24 + 0.1::double * rolling, 0), series)[:24]
    FROM (SELECT *, coalesce(series[1], typical) AS lag_1, coalesce(series[24], lag_1) AS lag_24,
                 if(list_count(series) >= 6, list_avg(series), lag_24) AS rolling
          FROM rolled WHERE step < 168))
SELECT site_id, timestamp, step, series[1] AS prediction_kwh FROM rolled WHERE step > 0"""


def custom_explainer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each site's latest demand into level, hour and day-type effects with a custom explainer."""
    readings = inputs.readings(spark, data_dir)
    contributions = simple.CalendarExplainer().fit(readings).explain(readings)
    return contributions.select("site_id", "feature", "timestamp", "contribution")


CUSTOM_EXPLAINER_SQL = f"""
SELECT site_id, unnest(['site_level', 'hour', 'is_weekend', 'residual']) AS feature, timestamp,
       unnest([a, b - a, c - b, demand_kwh - c]) AS contribution
FROM (SELECT *, avg(demand_kwh) OVER (PARTITION BY site_id) AS a,
             avg(demand_kwh) OVER (PARTITION BY site_id, hour(timestamp)) AS b,
             avg(demand_kwh) OVER (PARTITION BY site_id, hour(timestamp), isodow(timestamp) >= 6) AS c
      FROM {sql.READINGS} WHERE demand_kwh IS NOT NULL
      QUALIFY timestamp = max(timestamp) OVER (PARTITION BY site_id))"""
