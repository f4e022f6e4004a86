"""Fault injection drills: add synthetic outages and drift to real telemetry to evaluate detection and repair."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.functions.clock import timestamp_literal
from wattmend.functions.values import holds
from wattmend.operators.anomalies import DropDetector
from wattmend.operators.drift import prepare_drift_inputs, drift_score, is_drifting
from wattmend.operators.repair import repair_drops
from wattmend.panel import Panel

# Demand multipliers and outage duration for injected faults.
OUTAGE_FACTOR = 0.08
OUTAGE_HOURS = 72
DRIFT_FACTOR = 1.18

_HOUR = timedelta(hours=1)


def mark_faults(readings: Panel, drills: DataFrame) -> Panel:
    """Add each reading's ``fault_factor``, and the flags ``has_outage``, ``has_drift`` and ``in_outage``.

    Outages start one third of the way through the fleet's time range, and drift two thirds of the way
    through. Other fault kinds are ignored.
    """
    min_ts, max_ts = readings.span()
    outage_start = outage_end = drift_start = None
    if min_ts is not None:
        total_hours = (max_ts - min_ts) // _HOUR + 1
        outage_start = min_ts + total_hours // 3 * _HOUR
        outage_end = outage_start + OUTAGE_HOURS * _HOUR
        drift_start = min_ts + 2 * total_hours // 3 * _HOUR

    fault_flags = drills.groupBy("site_id").agg(
        F.expr("any(fault_kind = 'outage') AS has_outage"),
        F.expr("any(fault_kind = 'drift') AS has_drift"),
    )
    timestamp = F.col("timestamp")
    has_outage = holds("has_outage")
    has_drift = holds("has_drift")
    in_outage = (
        has_outage
        & (timestamp >= timestamp_literal(outage_start))
        & (timestamp < timestamp_literal(outage_end))
    )
    in_drift = has_drift & (timestamp >= timestamp_literal(drift_start))
    factor = F.when(in_outage, OUTAGE_FACTOR).otherwise(1.0) * F.when(
        in_drift, DRIFT_FACTOR
    ).otherwise(1.0)
    return readings.join(fault_flags).with_columns(
        {
            "has_outage": has_outage,
            "has_drift": has_drift,
            "in_outage": in_outage,
            "fault_factor": factor,
        }
    )


def inject_faults(readings: Panel, drills: DataFrame) -> Panel:
    """Multiply demand by the factor from :func:`mark_faults`, keeping the original as ``true_demand_kwh``."""
    demand_columns = {
        "true_demand_kwh": F.col("demand_kwh"),
        "demand_kwh": F.expr("demand_kwh * fault_factor"),
    }
    return mark_faults(readings, drills).with_columns(demand_columns)


def build_drill_report(
    readings: Panel, drills: DataFrame, detector: DropDetector = DropDetector()
) -> DataFrame:
    """Report, per site with injected faults, whether they were detected and the repair error against true demand."""
    faulted = inject_faults(readings, drills).where("has_outage OR has_drift")
    repaired, drift_aggs = prepare_drift_inputs(repair_drops(faulted, detector))
    report_aggs = {
        "has_outage": F.bool_or("has_outage"),
        "has_drift": F.bool_or("has_drift"),
        "event_found": F.bool_or("was_repaired"),
        "outage_rows": F.count_if("in_outage"),
        "outage_rows_repaired": F.expr("count_if(was_repaired AND in_outage)"),
        "other_rows_repaired": F.expr("count_if(was_repaired AND NOT in_outage)"),
        "repair_mae": F.expr(
            "avg(IF(in_outage, abs(demand_kwh - true_demand_kwh), NULL))"
        ),
    }
    site_stats = repaired.aggregate(report_aggs | drift_aggs).select(
        "site_id", *report_aggs, drift_score().alias("drift_score")
    )
    return site_stats.withColumn("drift_found", is_drifting())
