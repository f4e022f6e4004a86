"""Queries that measure per-site drift against historical readings."""

from pyspark.sql import DataFrame, SparkSession

from wattmend.operators import drift
from wattmend.queries import fragments as sql
from wattmend.queries import inputs
from wattmend.schemas import READING_KEY, MEASURES
from wattmend.session import run_in_parallel


def mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean shift between the history and the updates, per site and measure."""
    history, updates = run_in_parallel(
        spark,
        lambda: inputs.readings(spark, data_dir, (*READING_KEY, *MEASURES)),
        lambda: inputs.readings(
            spark, data_dir, (*READING_KEY, *MEASURES), inputs.UPDATES
        ),
    )
    return drift.compute_mean_shift(history, updates)


def _measure_means_sql(readings: str) -> str:
    measure_queries = (
        f"SELECT site_id, '{m}' AS measure, avg({m}) AS mean FROM {readings} GROUP BY ALL"
        for m in MEASURES
    )
    return f"({' UNION ALL '.join(measure_queries)})"


MEAN_SHIFT_SQL = f"""
SELECT *, if({sql.SHIFT_SCORE} < 1e-9, 0, {sql.SHIFT_SCORE}) AS shift_score
FROM (SELECT site_id, measure, if(h.site_id IS NULL, 0, h.mean) AS reference_mean,
             if(u.site_id IS NULL, 0, u.mean) AS current_mean
      FROM {_measure_means_sql(sql.READINGS)} h FULL JOIN {_measure_means_sql(sql.UPDATES)} u USING (site_id, measure))"""


def site_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site's drift by comparing its latest 168 readings with all earlier ones."""
    return drift.compute_site_drift(inputs.readings(spark, data_dir))


SITE_DRIFT_SQL = f"FROM {sql.drift(sql.READINGS)}"


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's end-of-day drift scores and flag the days on which drift started."""
    return drift.drift_history(inputs.readings(spark, data_dir))


DRIFT_HISTORY_SQL = f"""
WITH day_ends AS (
    SELECT site_id, timestamp::date AS as_of_date, row_number() OVER site AS reading_count,
           avg(demand_kwh) OVER (site ROWS BETWEEN UNBOUNDED PRECEDING AND 168 PRECEDING) AS reference_mean,
           avg(demand_kwh) OVER (site ROWS 167 PRECEDING) AS current_mean
    FROM {sql.READINGS} WINDOW site AS (PARTITION BY site_id ORDER BY timestamp)
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY site_id, timestamp::date))
SELECT *,
       is_drifting AND NOT lag(is_drifting, 1, false) OVER (PARTITION BY site_id ORDER BY as_of_date) AS newly_drifting
FROM (SELECT site_id, as_of_date, reading_count, if(reading_count <= 168, 0, {sql.SHIFT_SCORE}) AS drift_score,
             coalesce(drift_score >= 0.15, false) AS is_drifting
      FROM day_ends)"""
