"""Queries that load, write and validate telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.functions.clock import reading_date
from wattmend.operators import quality
from wattmend.plans.quarantine import run_quarantine
from wattmend.queries import fragments as sql
from wattmend.queries import inputs
from wattmend.schemas import READING_KEY, MEASURES, TELEMETRY_SCHEMA
from wattmend.sources import telemetry
from wattmend.sources.scratch import new_scratch_path


def load_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered rows in the canonical schema, replacing non-finite values with null."""
    return telemetry.load_telemetry(spark, f"{inputs.HISTORY}.parquet", data_dir)


LOAD_TELEMETRY_SQL = f"SELECT timestamp, site_id, {sql.finite_or_null(*MEASURES)}, tariff_code, is_holiday FROM meter_readings"


def write_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings partitioned by date, then read them back and summarize per site and day."""
    output_path = f"{new_scratch_path(spark, 'published')}/telemetry"
    telemetry.write_telemetry(
        inputs.readings(spark, data_dir, TELEMETRY_SCHEMA).rows, output_path
    )
    return (
        telemetry.load_telemetry(spark, output_path)
        .groupBy("site_id", reading_date().alias("reading_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(demand_kwh) AS demand_rows"),
            F.expr("sum(demand_kwh) AS demand_total_kwh"),
            F.expr("min(timestamp) AS first_ts"),
            F.expr("max(timestamp) AS last_ts"),
        )
    )


WRITE_TELEMETRY_SQL = f"""
SELECT site_id, timestamp::date AS reading_date, count(*) AS row_count, count(demand_kwh) AS demand_rows,
       sum(demand_kwh) AS demand_total_kwh, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM {sql.READINGS} GROUP BY ALL"""


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with null and duplicate key counts and whether the data passes strict validation."""
    return quality.key_report(
        quality.key_counts(inputs.deliveries(spark, data_dir))
    ).drop("issues")


VALIDATE_KEYS_SQL = """
SELECT *, total_rows > 0 AND null_timestamp_rows + null_site_rows + duplicate_rows = 0 AS is_valid
FROM (SELECT count(*) AS total_rows, count(*) - count(timestamp) AS null_timestamp_rows,
             count(*) - count(site_id) AS null_site_rows, count(*) FILTER (nth > 1) AS duplicate_rows
      FROM (SELECT *, row_number() OVER (PARTITION BY site_id, timestamp) AS nth FROM meter_readings))"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (site_id, timestamp) keys and flag those with conflicting demand values."""
    return quality.duplicate_keys(inputs.deliveries(spark, data_dir))


DUPLICATE_KEYS_SQL = """
SELECT site_id, timestamp, count(*) AS row_count, count(DISTINCT reading_id) AS delivery_count,
       count(DISTINCT if(isfinite(demand_kwh), demand_kwh, 'nan'::double)) > 1 AS demand_conflict,
       max(reading_id) AS winning_reading_id
FROM meter_readings WHERE site_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into accepted and quarantined sets, and return the quarantined ones with rejection reasons."""
    quarantined = run_quarantine(
        spark, inputs.path(data_dir), new_scratch_path(spark, "quarantine")
    ).quarantine
    return quarantined.select(
        "reading_id", *READING_KEY, "source_dataset", "reason", "copies"
    )


QUARANTINE_RECORDS_SQL = """
FROM (SELECT reading_id, site_id, timestamp, source_dataset,
             CASE WHEN site_id IS NULL THEN 'null_site_id'
                  WHEN timestamp IS NULL THEN 'null_timestamp'
                  WHEN reading_id < max(reading_id) OVER (PARTITION BY site_id, timestamp) THEN 'superseded'
                  WHEN demand_kwh IS NULL OR NOT isfinite(demand_kwh) THEN 'missing_demand'
                  WHEN demand_kwh < 0 THEN 'negative_demand' END AS reason,
             count(*) AS copies
      FROM meter_readings GROUP BY reading_id, site_id, timestamp, source_dataset, demand_kwh)
WHERE reason IS NOT NULL"""


def hourly_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count off-hour readings, null demand values, missing hours and gaps per site."""
    return quality.audit_grain(inputs.readings(spark, data_dir))


_HOURLY_GRID_SQL = f"""
WITH hours AS (
    SELECT site_id, date_trunc('hour', timestamp) AS start, count(*) AS n, avg(demand_kwh) AS mean_kwh,
           count(*) FILTER (timestamp <> date_trunc('hour', timestamp)) AS off_hour,
           count(*) FILTER (demand_kwh IS NULL) AS blank
    FROM {sql.READINGS} GROUP BY ALL),
grid AS (
    FROM (SELECT site_id, unnest(generate_series(min(start), max(start), INTERVAL 1 HOUR)) AS start
          FROM hours GROUP BY site_id)
    LEFT JOIN hours USING (site_id, start))"""

HOURLY_GRAIN_AUDIT_SQL = f"""{_HOURLY_GRID_SQL},
runs AS (SELECT *, count(n) OVER (PARTITION BY site_id ORDER BY start) AS run FROM grid)
SELECT site_id, sum(n)::bigint AS reading_count, sum(off_hour)::bigint AS off_hour_rows,
       sum(blank)::bigint AS null_demand_rows, count(*) AS expected_hours, count(*) - count(n) AS missing_hours,
       count(DISTINCT run) FILTER (n IS NULL) AS gap_count, max(run_hours) - 1 AS longest_gap_hours
FROM (SELECT *, count(*) OVER (PARTITION BY site_id, run) AS run_hours FROM runs) GROUP BY site_id"""


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site to a continuous hourly grid, forward-filling missing demand."""
    return quality.resample_hourly(inputs.readings(spark, data_dir))


RESAMPLE_HOURLY_SQL = f"""{_HOURLY_GRID_SQL}
SELECT site_id, start AS timestamp, coalesce(n, 0) AS reading_count,
       last_value(mean_kwh IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY start) AS demand_kwh,
       mean_kwh IS NULL AND demand_kwh IS NOT NULL AS is_filled
FROM grid"""
