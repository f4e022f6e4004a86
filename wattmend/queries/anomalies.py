"""Queries that detect and repair demand drops, and evaluate detection and repair quality."""

from pyspark.sql import DataFrame, SparkSession

from wattmend.operators import anomalies, faults, repair
from wattmend.operators.anomalies import DropDetector
from wattmend.operators.holdout import split_holdout
from wattmend.plans import studies
from wattmend.plans.drills import publish_with_faults
from wattmend.queries import fragments as sql
from wattmend.queries import inputs
from wattmend.schemas import DEMAND_COLUMNS, READING_KEY
from wattmend.sources.scratch import new_scratch_path
from wattmend.sources.tables import write_table


def low_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings at least 20% below their site's median."""
    return DropDetector().low_readings(inputs.readings(spark, data_dir))


LOW_READINGS_SQL = f"""
SELECT site_id, timestamp, demand_kwh, site_median_kwh, site_median_kwh * 0.8::double AS threshold_kwh
FROM {sql.with_low_flag(sql.READINGS)} WHERE is_low"""


def detect_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one anomaly event for each site with 48 or more low readings."""
    return DropDetector().detect(inputs.readings(spark, data_dir))


DETECT_DROPS_SQL = f"""
SELECT site_id, 'sustained_drop' AS anomaly_type, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
       0.2::double AS magnitude_fraction, 0.8::double AS confidence, true AS should_repair
FROM {sql.with_low_flag(sql.READINGS)} WHERE is_low GROUP BY site_id HAVING count(*) >= 48"""


def drop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive low readings, which distinguish real outages from isolated low values."""
    return anomalies.find_drop_episodes(inputs.readings(spark, data_dir))


DROP_EPISODES_SQL = f"""
SELECT site_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS low_rows,
       sum(site_median_kwh - demand_kwh) AS shortfall_kwh, count(*) >= 48 AS is_sustained
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY timestamp)
                - row_number() OVER (PARTITION BY site_id, is_low ORDER BY timestamp) AS episode
      FROM {sql.with_low_flag(sql.READINGS)} WHERE demand_kwh IS NOT NULL)
WHERE is_low GROUP BY site_id, episode"""


def hourly_median_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median demand by site and hour of day, which repairs use as replacement values."""
    return repair.hourly_median_profile(inputs.readings(spark, data_dir))


HOURLY_MEDIAN_PROFILE_SQL = f"""
SELECT site_id, hour(timestamp)::int AS hour, count(demand_kwh) AS demand_rows, median(demand_kwh) AS profile_demand_kwh
FROM {sql.READINGS} GROUP BY ALL"""


def repair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, with demand repaired within the time ranges of operator tickets."""
    tickets_df = inputs.table(spark, data_dir, inputs.TICKETS)
    return repair.repair_events(
        inputs.readings(spark, data_dir), tickets_df
    ).rows.select(*DEMAND_COLUMNS, "was_repaired")


_PROFILED_READINGS_SQL = f"""(SELECT *, median(demand_kwh) OVER (PARTITION BY site_id, hour(timestamp)) AS profile_kwh
    FROM {sql.READINGS})"""

REPAIR_DEMAND_SQL = f"""
SELECT site_id, timestamp, if(was_repaired, profile_kwh, demand_kwh) AS demand_kwh, was_repaired
FROM (SELECT *, {sql.in_repair_ticket("r")} AS was_repaired FROM {_PROFILED_READINGS_SQL} r)"""


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit log of original and repaired demand, with one row per ticket and reading."""
    tickets_df = inputs.table(spark, data_dir, inputs.TICKETS)
    audit_df = repair.audit_events(
        inputs.readings(spark, data_dir), tickets_df, applied_in_order_of="ticket_id"
    )
    return write_table(audit_df, new_scratch_path(spark, "repair-audit"))


REPAIR_AUDIT_SQL = f"""
SELECT ticket_id, r.site_id, timestamp,
       if(row_number() OVER (PARTITION BY r.site_id, timestamp ORDER BY ticket_id) = 1, demand_kwh, profile_kwh)
           AS original_demand_kwh,
       profile_kwh AS repaired_demand_kwh, 'hourly_median_profile' AS repair_method, anomaly_type
FROM {_PROFILED_READINGS_SQL} r
JOIN anomaly_tickets t ON t.site_id = r.site_id AND should_repair AND timestamp BETWEEN start_ts AND end_ts"""


def repair_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each site as ``clean``, ``healed`` or ``escalate`` (manual review) after up to three repair rounds."""
    return repair.escalate(inputs.readings(spark, data_dir))


def _repair_round_sql(readings_sql: str) -> str:
    return f"""(SELECT site_id, timestamp, demand_kwh,
        rounds + max(was_repaired::int) OVER (PARTITION BY site_id) AS rounds FROM {sql.healed(readings_sql)})"""


REPAIR_ESCALATION_SQL = f"""
WITH raw AS (SELECT *, 0 AS rounds FROM {sql.READINGS}),
once AS {_repair_round_sql("raw")}, twice AS {_repair_round_sql("once")}, thrice AS {_repair_round_sql("twice")}
SELECT site_id, rounds, low_rows_before, low_rows_after, demand_total_kwh,
       CASE WHEN rounds = 0 THEN 'clean' WHEN low_rows_after >= 48 THEN 'escalate' ELSE 'healed' END AS outcome
FROM (SELECT site_id, count(*) FILTER (is_low) AS low_rows_before FROM {sql.with_low_flag("raw")} GROUP BY ALL)
JOIN (SELECT site_id, rounds, count(*) FILTER (is_low) AS low_rows_after, sum(demand_kwh) AS demand_total_kwh
      FROM {sql.with_low_flag("thrice")} GROUP BY ALL) USING (site_id)"""


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject the outages and drift from the drills table, and publish the result as a separate dataset."""
    drills_path = inputs.path(data_dir, inputs.DRILLS)
    faulted_df = publish_with_faults(
        spark, inputs.path(data_dir), drills_path, new_scratch_path(spark, "drill")
    )
    return faulted_df.select(*READING_KEY, "fault_factor", "demand_kwh")


_FAULTED_READINGS_SQL = f"""(
WITH timeline AS (
    SELECT *, min(timestamp) OVER () AS origin,
           epoch_us(max(timestamp) OVER () - min(timestamp) OVER ()) // 3600000000 + 1 AS hours,
           site_id IN (SELECT site_id FROM fault_drills WHERE fault_kind = 'outage') AS has_outage,
           site_id IN (SELECT site_id FROM fault_drills WHERE fault_kind = 'drift') AS has_drift
    FROM {sql.READINGS})
SELECT site_id, timestamp, has_outage, has_drift, demand_kwh AS true_kwh,
       has_outage AND timestamp >= origin + to_hours(hours // 3)
                  AND timestamp < origin + to_hours(hours // 3 + 72) AS in_outage,
       if(in_outage, 0.08::double, 1)
           * if(has_drift AND timestamp >= origin + to_hours(2 * hours // 3), 1.18::double, 1) AS fault_factor,
       true_kwh * fault_factor AS demand_kwh
FROM timeline)"""

INJECT_FAULTS_SQL = (
    f"SELECT site_id, timestamp, fault_factor, demand_kwh FROM {_FAULTED_READINGS_SQL}"
)


def fault_drill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detection results and repair accuracy for each site with injected faults."""
    return faults.build_drill_report(
        inputs.readings(spark, data_dir), inputs.table(spark, data_dir, inputs.DRILLS)
    )


FAULT_DRILL_REPORT_SQL = f"""
WITH repaired AS MATERIALIZED {sql.healed(_FAULTED_READINGS_SQL)}
SELECT site_id, has_outage, has_drift, bool_or(was_repaired) AS event_found,
       count(*) FILTER (in_outage) AS outage_rows,
       count(*) FILTER (in_outage AND was_repaired) AS outage_rows_repaired,
       count(*) FILTER (NOT in_outage AND was_repaired) AS other_rows_repaired,
       avg(abs(demand_kwh - true_kwh)) FILTER (in_outage) AS repair_mae,
       drift_score, coalesce(drift_score >= 0.15, false) AS drift_found
FROM repaired JOIN {sql.drift("repaired")} USING (site_id) WHERE has_outage OR has_drift GROUP BY ALL"""


def detector_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of 16 detector settings, count flagged sites and the healthy readings that repair would overwrite."""
    return anomalies.sweep_detector_thresholds(inputs.readings(spark, data_dir))


DETECTOR_THRESHOLD_SWEEP_SQL = f"""
WITH judged AS (
    SELECT site_id, timestamp, fraction, demand_kwh <= site_median_kwh * (1 - fraction) AS low
    FROM (SELECT *, unnest([0.1, 0.2, 0.25, 0.5]::double[]) AS fraction FROM {sql.with_low_flag(sql.READINGS)})),
covered AS (
    SELECT *, count(*) FILTER (low) OVER site AS lows FROM judged WINDOW site AS (PARTITION BY site_id, fraction)
    QUALIFY timestamp BETWEEN min(timestamp) FILTER (low) OVER site AND max(timestamp) FILTER (low) OVER site),
settings AS (
    SELECT *, unnest([6, 24, 48, 96]) AS min_duration_hours
    FROM (SELECT unnest([0.1, 0.2, 0.25, 0.5]::double[]) AS min_drop_fraction))
SELECT min_drop_fraction, min_duration_hours, count(DISTINCT site_id) AS flagged_sites,
       count(*) FILTER (low) AS low_rows, count(site_id) AS covered_rows, count(*) FILTER (NOT low) AS healthy_rows
FROM settings LEFT JOIN covered ON fraction = min_drop_fraction AND lows >= min_duration_hours GROUP BY ALL"""


def detector_ticket_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-site overlap between readings covered by detected events and by operator tickets."""
    tickets_df = inputs.table(spark, data_dir, inputs.TICKETS)
    return repair.compare_with_tickets(inputs.readings(spark, data_dir), tickets_df)


DETECTOR_TICKET_AGREEMENT_SQL = f"""
SELECT site_id, coalesce(bool_or(in_event), false)::bigint AS event_count, count(ticket_id) AS ticket_count,
       count(*) FILTER (in_event AND in_ticket) AS both_rows,
       count(*) FILTER (in_event AND NOT in_ticket) AS detector_only_rows,
       count(*) FILTER (in_ticket AND NOT in_event) AS ticket_only_rows
FROM (SELECT site_id, was_repaired AS in_event, {sql.in_repair_ticket("r")} AS in_ticket FROM {sql.healed(sql.READINGS)} r
      UNION ALL BY NAME SELECT site_id, ticket_id FROM anomaly_tickets)
GROUP BY site_id HAVING event_count + ticket_count > 0"""


def outage_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site with an outage, report the energy restored by repair and whether the recommendation changed."""
    return studies.outage_impact(inputs.readings(spark, data_dir))


OUTAGE_IMPACT_REPORT_SQL = f"""
WITH repaired AS MATERIALIZED {sql.healed(sql.READINGS)}
SELECT *, {sql.action("forecast_total_kwh")} AS action,
       (forecast_total_kwh > 500) <> (unrepaired_total_kwh > 500) AS action_changed
FROM (SELECT site_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS repaired_rows,
             coalesce(sum(demand_kwh - original_kwh), 0) AS restored_kwh
      FROM repaired WHERE was_repaired GROUP BY site_id)
JOIN (SELECT site_id, sum(after) AS forecast_total_kwh, sum(before) AS unrepaired_total_kwh
      FROM (SELECT site_id, coalesce(avg(demand_kwh), 0) AS after, coalesce(avg(original_kwh), 0) AS before
            FROM repaired GROUP BY site_id, hour(timestamp))
      GROUP BY site_id) USING (site_id)"""


def repair_benefit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repaired site, compare the baseline's MAE on a 72-hour holdout with and without repair."""
    return studies.repair_benefit(
        split_holdout(inputs.readings(spark, data_dir), holdout_hours=72)
    )


REPAIR_BENEFIT_BACKTEST_SQL = f"""
WITH sides AS MATERIALIZED {sql.with_cutoff(sql.READINGS, 72)},
repaired AS MATERIALIZED {sql.healed("(FROM sides WHERE is_train)")},
means AS (SELECT site_id, hour(timestamp) AS hour, avg(original_kwh) AS before, avg(demand_kwh) AS after
          FROM repaired GROUP BY ALL)
SELECT site_id, repaired_rows, count(*) AS rows_scored,
       avg(abs(coalesce(before, 0) - demand_kwh)) AS mae_raw, avg(abs(coalesce(after, 0) - demand_kwh)) AS mae_repaired
FROM (SELECT *, hour(timestamp) AS hour FROM sides WHERE NOT is_train AND demand_kwh IS NOT NULL)
JOIN (SELECT site_id, count(*) AS repaired_rows FROM repaired WHERE was_repaired GROUP BY site_id) USING (site_id)
LEFT JOIN means USING (site_id, hour) GROUP BY ALL"""
