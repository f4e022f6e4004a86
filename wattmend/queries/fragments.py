"""DuckDB SQL fragments shared across queries. Subquery builders take and return relations as SQL strings."""

from wattmend.schemas import PREDICTION_COLUMNS, MEASURES, TELEMETRY_SCHEMA

CANONICAL_COLUMNS = ", ".join(TELEMETRY_SCHEMA)

CALENDAR_COLUMNS = """hour(timestamp)::int AS hour, (isodow(timestamp) - 1)::int AS day_of_week,
    month(timestamp)::int AS month, isodow(timestamp) >= 6 AS is_weekend"""

FIXED_BAND = "prediction_kwh * 0.85::double AS lower_kwh, prediction_kwh * 1.15::double AS upper_kwh"

METRICS = """count(*) AS rows_scored,
    avg(abs(prediction_kwh - demand_kwh)) AS mae,
    sqrt(avg((prediction_kwh - demand_kwh) ^ 2)) AS rmse,
    avg(abs((prediction_kwh - demand_kwh) / nullif(demand_kwh, 0))) AS mape,
    avg(coalesce(demand_kwh BETWEEN lower_kwh AND upper_kwh, false)::int) AS coverage_90"""

TRAINING_MEAN = "coalesce(avg(demand_kwh) FILTER (is_train) OVER (PARTITION BY site_id, hour(timestamp)), 0)"

SHIFT_SCORE = "abs(current_mean - reference_mean) / if(reference_mean = 0, 1, abs(reference_mean))"


def finite_or_null(*columns: str) -> str:
    return ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in columns
    )


def action(total_column: str) -> str:
    return f"if({total_column} > 500, 'evaluate_battery_expansion', 'maintain_current_assets')"


def latest_per_key(table: str, key: str, version_column: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {version_column} DESC) = 1)"


def latest_readings(table: str) -> str:
    return f"""(SELECT * REPLACE ({finite_or_null(*MEASURES)}) FROM {latest_per_key(table, "site_id, timestamp", "reading_id")}
        WHERE site_id IS NOT NULL AND timestamp IS NOT NULL)"""


READINGS = latest_readings("meter_readings")
UPDATES = latest_readings("reading_updates")
MERGED_READINGS = f"(FROM {UPDATES} UNION ALL FROM {READINGS} ANTI JOIN {UPDATES} USING (site_id, timestamp))"
PROFILES = latest_per_key("routing_profiles", "site_id", "profile_id")

IMPUTED_READINGS = f"""(SELECT timestamp, site_id, demand_kwh,
    coalesce(temperature_c, median(temperature_c) OVER (), 20) AS temperature_c,
    coalesce(solar_kw, 0) AS solar_kw, coalesce(battery_soc, 0.5) AS battery_soc,
    coalesce(tariff_code, 'unknown') AS tariff_code, coalesce(is_holiday, false) AS is_holiday
    FROM {READINGS})"""


def in_repair_ticket(alias: str) -> str:
    return f"""EXISTS (FROM anomaly_tickets t
        WHERE t.should_repair AND t.site_id = {alias}.site_id AND {alias}.timestamp BETWEEN t.start_ts AND t.end_ts)"""


def points(key: str) -> str:
    return f"""(FROM (SELECT * REPLACE ({finite_or_null(*PREDICTION_COLUMNS)}) FROM {latest_per_key("issued_forecasts", key, "point_id")})
        WHERE prediction_kwh IS NOT NULL)"""


def with_cutoff(readings: str, holdout_hours: int = 24) -> str:
    return f"""(SELECT *, timestamp <= cutoff AS is_train
        FROM (SELECT *, max(timestamp) OVER () - INTERVAL {holdout_hours} HOUR AS cutoff FROM {readings}))"""


def with_low_flag(readings: str) -> str:
    return f"""(SELECT *, demand_kwh <= site_median_kwh * 0.8::double AS is_low
        FROM (SELECT *, median(demand_kwh) OVER (PARTITION BY site_id) AS site_median_kwh FROM {readings}))"""


def healed(readings: str) -> str:
    return f"""(SELECT * EXCLUDE (demand_kwh, is_low, site_median_kwh), demand_kwh AS original_kwh,
            if(was_repaired, median(demand_kwh) OVER (PARTITION BY site_id, hour(timestamp)), demand_kwh) AS demand_kwh
        FROM (SELECT *, count(*) FILTER (is_low) OVER site >= 48
                    AND timestamp BETWEEN min(timestamp) FILTER (is_low) OVER site
                                      AND max(timestamp) FILTER (is_low) OVER site AS was_repaired
              FROM {with_low_flag(readings)} WINDOW site AS (PARTITION BY site_id)))"""


def hourly_means(readings: str) -> str:
    return f"""(SELECT site_id, hour(timestamp)::int AS hour, avg(demand_kwh) AS mean_kwh, count(*) AS demand_rows
        FROM {readings} WHERE demand_kwh IS NOT NULL GROUP BY ALL)"""


def future(readings: str, horizon_hours: int = 24) -> str:
    return f"""(SELECT site_id, last_ts + to_hours(step) AS timestamp, step::int AS step
        FROM (SELECT site_id, max(timestamp) AS last_ts, unnest(range(1, {horizon_hours + 1})) AS step
              FROM {readings} GROUP BY site_id))"""


def baseline_points(readings: str, horizon_hours: int = 24) -> str:
    return f"""(SELECT f.*, coalesce(mean_kwh, 0) AS prediction_kwh FROM {future(readings, horizon_hours)} f
        LEFT JOIN {hourly_means(readings)} m ON m.site_id = f.site_id AND m.hour = hour(f.timestamp))"""


def drift(readings: str) -> str:
    return f"""(SELECT *, if(reading_count <= 168, 0, {SHIFT_SCORE}) AS drift_score FROM (
        SELECT site_id, count(*) AS reading_count,
               avg(demand_kwh) FILTER (age > 168) AS reference_mean, avg(demand_kwh) FILTER (age <= 168) AS current_mean
        FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY timestamp DESC) AS age FROM {readings})
        GROUP BY site_id))"""


def scores(readings: str, peer_group_key: str = "true") -> str:
    return f"""(SELECT *,
            if(business_impact_score >= 0.85 OR volatility_score >= 0.8, 'heavyweight', 'lightweight') AS assigned_tier
        FROM (SELECT site_id, median_kwh, drift_score,
                if(median_kwh > 0, median_kwh / max(median_kwh) OVER (PARTITION BY {peer_group_key}), 0)
                    AS business_impact_score,
                least(coalesce(drift_score, 0), 1) AS volatility_score
            FROM (SELECT site_id, median(demand_kwh) AS median_kwh FROM {readings} GROUP BY site_id)
            JOIN {drift(readings)} USING (site_id)))"""


def with_retrain_flag(repaired_readings: str, peer_group_key: str = "true") -> str:
    return f"""(SELECT *,
            anomaly_count > 0 AND coalesce(drift_score, 0) >= 0.15 AND business_impact_score >= 0.5 AS should_retrain
        FROM {scores(repaired_readings, peer_group_key)}
        JOIN (SELECT site_id, bool_or(was_repaired)::bigint AS anomaly_count,
                     count(*) FILTER (was_repaired) AS repair_count
              FROM {repaired_readings} GROUP BY site_id) USING (site_id))"""


def decisions(readings: str) -> str:
    return f"""(WITH repaired AS MATERIALIZED {healed(readings)}
        SELECT site_id, anomaly_count, repair_count, drift_score, business_impact_score, assigned_tier,
               forecast_total_kwh, {action("forecast_total_kwh")} AS action,
               if(forecast_total_kwh > 500, 12000, 1500)::double AS estimated_value_usd, should_retrain,
               if(business_impact_score >= 0.85, 'high', 'normal') AS priority
        FROM {with_retrain_flag("repaired")}
        JOIN (SELECT site_id, sum(prediction_kwh) AS forecast_total_kwh
              FROM {baseline_points("repaired")} GROUP BY site_id) USING (site_id))"""
