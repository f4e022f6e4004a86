"""Repair of anomalous demand using each site's hourly median profile, with an audit trail.

Every reading within an event, including normal and null ones, is replaced by the median of the site's
unrepaired demand for that hour of day. The median includes the anomalous readings.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.functions.values import zero_if_null
from wattmend.operators.anomalies import (
    DROP_TYPE,
    Detector,
    DropDetector,
    with_site_median,
)
from wattmend.operators.ranges import (
    covered_time,
    cut_into_hours,
    join_hours,
    mark_covered,
    repairable,
)
from wattmend.panel import Panel
from wattmend.schemas import READING_KEY
from wattmend.sources.scratch import stage

REPAIR_METHOD = "hourly_median_profile"


@dataclass(frozen=True)
class RepairResult:
    """Repaired ``readings``, the ``events`` that triggered the repairs, and one audit record per repair.

    The readings also include ``original_demand_kwh`` and ``was_repaired``.
    """

    readings: Panel
    events: DataFrame
    repairs: DataFrame


def hourly_median_profile(readings: Panel) -> DataFrame:
    """Compute the exact median demand per site and hour of day."""
    profile = readings.medians(
        {"profile_demand_kwh": F.col("demand_kwh")},
        per="hour",
        also={"demand_rows": F.count("demand_kwh")},
    )
    return profile.select("site_id", "hour", "demand_rows", "profile_demand_kwh")


def _with_hourly_profile(readings: Panel, demand: Column) -> Panel:
    with_profile = readings.with_median("profile_kwh", demand, per="hour")
    return with_profile if readings.period == "hour" else with_profile.drop("hour")


def _apply_repairs(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("demand_kwh", "original_demand_kwh").selectExpr(
        "* EXCEPT (profile_kwh)",
        "IF(was_repaired, profile_kwh, original_demand_kwh) AS demand_kwh",
    )


def _get_repair_intervals(readings: Panel, events: DataFrame) -> DataFrame:
    return stage(covered_time(repairable(events), readings.census.span), "covered-time")


def repair_drops(readings: Panel, detector: DropDetector = DropDetector()) -> Panel:
    """Detect and repair sustained drops in one step. Also adds each site's pre-repair ``low_rows`` count."""
    flagged = detector.mark(readings).transform(
        lambda rows: rows.withColumnRenamed("in_event", "was_repaired")
    )
    flagged_site_demand = F.when(detector.is_sustained(), F.col("demand_kwh"))
    return _with_hourly_profile(flagged, flagged_site_demand).transform(_apply_repairs)


def repair_events(readings: Panel, events: DataFrame) -> Panel:
    """Repair the readings within any of the given events, which may overlap."""
    intervals = _get_repair_intervals(readings, events)
    with_profile = _with_hourly_profile(readings, F.col("demand_kwh"))
    return with_profile.transform(
        lambda rows: _apply_repairs(mark_covered(rows, intervals, "was_repaired"))
    )


def audit_events(
    readings: Panel, events: DataFrame, applied_in_order_of: str
) -> DataFrame:
    """Build one audit record for each event and each reading within it.

    Events are applied sequentially, ordered by the unique column ``applied_in_order_of``. Where they overlap,
    only the first records the raw demand as ``original_demand_kwh``; later ones record the repaired value.
    """
    order_column = applied_in_order_of
    event_ranges = repairable(events).select(
        "site_id", "start_ts", "end_ts", "anomaly_type", order_column
    )
    event_hours = stage(
        cut_into_hours(event_ranges, readings.census.span), "event-hours"
    )
    with_profile = _with_hourly_profile(readings, F.col("demand_kwh")).rows.select(
        *READING_KEY, "demand_kwh", "profile_kwh"
    )
    is_first_event = (
        f"{order_column} = min({order_column}) OVER (PARTITION BY site_id, timestamp)"
    )
    return join_hours(with_profile, event_hours, "inner").selectExpr(
        order_column,
        *READING_KEY,
        f"IF({is_first_event}, demand_kwh, profile_kwh) AS original_demand_kwh",
        "profile_kwh AS repaired_demand_kwh",
        f"'{REPAIR_METHOD}' AS repair_method",
        "anomaly_type",
    )


def build_audit_records(repaired: DataFrame, anomaly_type: str) -> DataFrame:
    """Build one audit record per repaired reading."""
    return repaired.where("was_repaired").select(
        *READING_KEY,
        "original_demand_kwh",
        F.col("demand_kwh").alias("repaired_demand_kwh"),
        F.lit(REPAIR_METHOD).alias("repair_method"),
        F.lit(anomaly_type).alias("anomaly_type"),
    )


def detect_and_repair(
    readings: Panel,
    detector: Detector = DropDetector(),
    writer: Callable[[DataFrame], DataFrame] | None = None,
) -> RepairResult:
    """Detect, repair and audit anomalies. The repaired readings are materialized with :meth:`Panel.stored`."""
    if isinstance(detector, DropDetector):
        repaired = repair_drops(readings, detector).drop("low_rows").stored(writer)
        event_bounds = {"start_ts": F.min("timestamp"), "end_ts": F.max("timestamp")}
        events = detector.as_events(
            repaired.where("was_repaired").aggregate(event_bounds)
        )
        return RepairResult(
            repaired, events, build_audit_records(repaired.rows, DROP_TYPE)
        )

    readings = readings.stored()
    sort_key = F.struct(
        "start_ts",
        "end_ts",
        "anomaly_type",
        F.monotonically_increasing_id().alias("serial"),
    )
    events = stage(detector.detect(readings).withColumn("turn", sort_key), "events")
    repairs = audit_events(readings, events, "turn").drop("turn")
    return RepairResult(
        repair_events(readings, events).stored(writer), events.drop("turn"), repairs
    )


def escalate(
    readings: Panel, detector: DropDetector = DropDetector(), max_attempts: int = 3
) -> DataFrame:
    """Repair up to ``max_attempts`` times and label each site ``clean``, ``healed`` or ``escalate`` (manual review).

    All attempts share one sort, and none retains another's lookup tables, so task memory does not grow
    with the number of attempts.
    """
    current = readings.sorted_by_site().with_period("hour")
    for attempt in range(max_attempts):
        repaired = repair_drops(current, detector).with_columns(
            {f"low_rows_{attempt}": F.col("low_rows")}
        )
        current = repaired.drop(
            "low_rows", "was_repaired", "original_demand_kwh"
        ).with_crowded_stored()

    needed_repair_exprs = [
        f"int(low_rows_{attempt} >= {detector.min_duration_hours})"
        for attempt in range(max_attempts)
    ]
    site_stats = with_site_median(current).aggregate(
        {
            "rounds": F.expr(f"max({' + '.join(needed_repair_exprs)})"),
            "low_rows_before": F.max("low_rows_0"),
            "low_rows_after": F.count_if(detector.is_low()),
            "demand_total_kwh": F.sum("demand_kwh"),
        }
    )
    outcome = (
        F.when(F.col("rounds") == 0, "clean")
        .when(F.col("low_rows_after") >= detector.min_duration_hours, "escalate")
        .otherwise("healed")
    )
    return site_stats.withColumn("outcome", outcome)


def count_events(events: DataFrame, output_column: str = "anomaly_count") -> DataFrame:
    """Count events per site. Sites without events are omitted."""
    return events.groupBy("site_id").agg(F.count("*").alias(output_column))


def compare_with_tickets(
    readings: Panel, tickets: DataFrame, detector: DropDetector = DropDetector()
) -> DataFrame:
    """For each site with an event or a ticket, count the readings covered by both and by only one of them."""
    ticket_intervals = _get_repair_intervals(readings, tickets)
    flagged = detector.mark(readings).transform(
        lambda rows: mark_covered(rows, ticket_intervals, "in_ticket")
    )
    overlap_aggs = {
        "both_rows": F.expr("count_if(in_event AND in_ticket)"),
        "detector_only_rows": F.expr("count_if(in_event AND NOT in_ticket)"),
        "ticket_only_rows": F.expr("count_if(in_ticket AND NOT in_event)"),
    }
    site_stats = flagged.aggregate(
        {"event_count": F.expr("bigint(any(in_event))"), **overlap_aggs}
    )
    count_columns = [
        zero_if_null(name).alias(name)
        for name in ("event_count", "ticket_count", *overlap_aggs)
    ]
    return (
        site_stats.join(count_events(tickets, "ticket_count"), "site_id", "full")
        .select("site_id", *count_columns)
        .where("event_count + ticket_count > 0")
    )
