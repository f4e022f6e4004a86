"""Detection of outage-like drops in demand."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.functions.values import holds
from wattmend.panel import Panel
from wattmend.schemas import DEMAND_COLUMNS

# Anomaly type and confidence reported for a detected drop.
DROP_TYPE = "sustained_drop"
DROP_CONFIDENCE = 0.8


class Detector(Protocol):
    """Interface for detectors that find anomalies for the jobs to repair."""

    def detect(self, readings: Panel) -> DataFrame:
        """Return events with the schema of :meth:`DropDetector.detect`. A site may have any number of events."""


def with_site_median(readings: Panel) -> Panel:
    """Add ``site_median_kwh``, the exact median demand over the site's full history."""
    return readings.with_median("site_median_kwh", F.col("demand_kwh"))


@dataclass(frozen=True)
class DropDetector:
    """Flags a site when enough of its readings are at least ``min_drop_fraction`` below its median.

    Duration is counted in readings, not clock hours, and the readings need not be consecutive. A site
    therefore has at most one event, spanning its first low reading to its last.
    """

    min_duration_hours: int = 48
    min_drop_fraction: float = 0.2
    columns = DEMAND_COLUMNS

    def __post_init__(self) -> None:
        if self.min_duration_hours < 1:
            raise ValueError(
                f"min_duration_hours must be at least 1, not {self.min_duration_hours}"
            )
        if not 0 <= self.min_drop_fraction <= 1:
            raise ValueError(
                f"min_drop_fraction must be from 0 to 1, not {self.min_drop_fraction}"
            )

    def threshold(self, median_col: str = "site_median_kwh") -> Column:
        return F.col(median_col) * (1.0 - self.min_drop_fraction)

    def is_low(self, median_col: str = "site_median_kwh") -> Column:
        """Return whether demand is at or below the threshold, or null if the demand or median is null."""
        return F.col("demand_kwh") <= self.threshold(median_col)

    def low_summary(self, median_col: str = "site_median_kwh") -> dict[str, Column]:
        """Return aggregate expressions for the count of low readings and their first and last timestamps."""
        low_ts = F.when(self.is_low(median_col), F.col("timestamp"))
        return {
            "low_rows": F.count(low_ts),
            "start_ts": F.min(low_ts),
            "end_ts": F.max(low_ts),
        }

    def is_sustained(self) -> Column:
        return F.col("low_rows") >= self.min_duration_hours

    def low_readings(self, readings: Panel) -> DataFrame:
        """Return the low readings with the ``site_median_kwh`` and ``threshold_kwh`` they were compared against."""
        return (
            with_site_median(readings)
            .rows.where(self.is_low())
            .withColumn("threshold_kwh", self.threshold())
        )

    def detect(self, readings: Panel) -> DataFrame:
        """Return one event for each site with a sustained drop."""
        return self.as_events(
            with_site_median(readings)
            .aggregate(self.low_summary())
            .where(self.is_sustained())
        )

    def mark(self, readings: Panel) -> Panel:
        """Add the site's ``low_rows`` and an ``in_event`` flag, avoiding a join with the detected events."""
        with_summary = with_site_median(readings).with_aggregates(self.low_summary())
        in_event = holds(
            self.is_sustained() & F.expr("timestamp BETWEEN start_ts AND end_ts")
        )
        return with_summary.with_columns({"in_event": in_event}).drop(
            "site_median_kwh", "start_ts", "end_ts"
        )

    def as_events(self, ranges_df: DataFrame) -> DataFrame:
        """Convert time ranges (``site_id``, ``start_ts``, ``end_ts``) to this detector's event schema."""
        return ranges_df.select(
            "site_id",
            F.lit(DROP_TYPE).alias("anomaly_type"),
            "start_ts",
            "end_ts",
            F.lit(float(self.min_drop_fraction)).alias("magnitude_fraction"),
            F.lit(DROP_CONFIDENCE).alias("confidence"),
            F.lit(True).alias("should_repair"),
        )


def find_drop_episodes(
    readings: Panel, detector: DropDetector = DropDetector()
) -> DataFrame:
    """Find runs of consecutive low readings. Only a healthy reading ends a run; null demand does not."""
    labeled = (
        with_site_median(readings)
        .with_columns({"is_low": detector.is_low()})
        .where("is_low IS NOT NULL")
    )
    # Gaps and islands: low readings in the same episode share a running count of healthy readings.
    with_episode_key = labeled.with_running_count("healthy_before", ~F.col("is_low"))
    episodes_df = with_episode_key.where("is_low").aggregate(
        {
            "start_ts": F.min("timestamp"),
            "end_ts": F.max("timestamp"),
            "low_rows": F.count("*"),
            "shortfall_kwh": F.expr("sum(site_median_kwh - demand_kwh)"),
        },
        "healthy_before",
    )
    return episodes_df.drop("healthy_before").withColumn(
        "is_sustained", detector.is_sustained()
    )


def sweep_detector_thresholds(
    readings: Panel,
    fractions: Sequence[float] = (0.1, 0.2, 0.25, 0.5),
    durations: Sequence[int] = (6, 24, 48, 96),
) -> DataFrame:
    """Count the flagged sites and the readings a repair would overwrite for each fraction and duration pair.

    All settings are evaluated as separate columns, so the readings are not duplicated per setting.
    """
    bound_aggs, count_aggs = {}, {}
    for i, fraction in enumerate(fractions):
        detector = DropDetector(min_drop_fraction=fraction)
        summary = detector.low_summary()
        bound_aggs |= {f"start_{i}": summary["start_ts"], f"end_{i}": summary["end_ts"]}
        is_covered = F.expr(f"timestamp BETWEEN start_{i} AND end_{i}")
        count_aggs |= {
            f"low_{i}": summary["low_rows"],
            f"covered_{i}": F.count_if(is_covered),
            f"healthy_{i}": F.count_if(is_covered & ~detector.is_low()),
        }
    site_counts_df = (
        with_site_median(readings).with_aggregates(bound_aggs).aggregate(count_aggs)
    )

    def build_result_expr(i: int, duration: int) -> str:
        is_flagged = f"low_{i} >= {duration}"
        total_exprs = [
            f"coalesce(sum(IF({is_flagged}, {metric}_{i}, 0)), 0) AS {metric}_rows"
            for metric in ("low", "covered", "healthy")
        ]
        setting_expr = (
            f"{fractions[i]}D AS min_drop_fraction, {duration} AS min_duration_hours"
        )
        return f"struct({setting_expr}, count_if({is_flagged}) AS flagged_sites, {', '.join(total_exprs)})"

    result_exprs = [
        build_result_expr(i, duration)
        for i, duration in product(range(len(fractions)), durations)
    ]
    return site_counts_df.selectExpr(
        f"array({', '.join(result_exprs)}) AS outcomes"
    ).selectExpr("inline(outcomes)")
