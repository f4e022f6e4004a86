"""Sketch-based approximations of the most expensive statistics, each computed in one pass with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.functions.clock import reading_date
from wattmend.operators.anomalies import DropDetector
from wattmend.panel import HAS_KEY, Panel
from wattmend.schemas import MEASURES

# Accuracy (1 / relative rank error) of the quantile sketches, and log2 of the HyperLogLog bucket count.
SITE_ACCURACY = 1_000
FLEET_ACCURACY = 10_000
DISTINCT_SKETCH_BITS = 14


def approx_detect_drops(
    readings: Panel, detector: DropDetector = DropDetector()
) -> DataFrame:
    """Summarize low readings and any drop event per site with non-null demand, using an approximate median."""
    approx_median = F.percentile_approx("demand_kwh", 0.5, SITE_ACCURACY)
    with_median = readings.where("demand_kwh IS NOT NULL").with_aggregates(
        {"site_median_kwh": approx_median}
    )
    site_stats = with_median.aggregate(
        {
            "demand_rows": F.count("*"),
            "median_kwh": F.max("site_median_kwh"),
            **detector.low_summary(),
        }
    )
    return site_stats.withColumn("has_event", detector.is_sustained()).selectExpr(
        "* EXCEPT (start_ts, end_ts)",
        "IF(has_event, start_ts, NULL) AS start_ts",
        "IF(has_event, end_ts, NULL) AS end_ts",
    )


def approx_margins(
    readings: Panel, percents: Sequence[int] = (50, 80, 90, 98)
) -> DataFrame:
    """Estimate fleet-wide quantiles of the absolute difference between demand and its site's hourly mean."""
    non_null_readings = readings.where("demand_kwh IS NOT NULL")
    with_hourly_mean = non_null_readings.with_aggregates(
        {"mean_kwh": F.avg("demand_kwh")}, per="hour"
    ).rows
    levels = [percent / 100 for percent in percents]
    residual_stats = with_hourly_mean.agg(
        F.count("*").alias("residual_rows"),
        F.percentile_approx(
            F.expr("abs(demand_kwh - mean_kwh)"), levels, FLEET_ACCURACY
        ).alias("margins"),
    )
    by_level = residual_stats.select(
        "*", F.posexplode(F.lit(list(percents))).alias("slot", "level_percent")
    )
    return by_level.selectExpr(
        "level_percent", "residual_rows", "coalesce(margins[slot], 0) AS margin_kwh"
    )


def approx_fleet_profile(telemetry: DataFrame) -> DataFrame:
    """Profile raw telemetry per day and measure: non-null and null counts, approximate site count and p10/p50/p90."""
    valid_df = telemetry.where(HAS_KEY).select(
        reading_date().alias("reading_date"),
        F.xxhash64("site_id").alias("site"),
        *MEASURES,
    )
    site_sketch_expr = (
        f"hll_sketch_agg(IF(value IS NULL, NULL, site), {DISTINCT_SKETCH_BITS})"
    )
    profile = (
        valid_df.unpivot(["reading_date", "site"], list(MEASURES), "measure", "value")
        .groupBy("reading_date", "measure")
        .agg(
            F.expr("count(value) AS value_rows"),
            F.expr("count_if(value IS NULL) AS missing_rows"),
            F.expr(f"hll_sketch_estimate({site_sketch_expr}) AS site_count"),
            F.percentile_approx("value", [0.1, 0.5, 0.9], SITE_ACCURACY).alias(
                "levels"
            ),
        )
    )
    return profile.selectExpr(
        "* EXCEPT (levels)", "levels[0] AS p10", "levels[1] AS p50", "levels[2] AS p90"
    )
