"""Approximate statistics for cases where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from wattmend.operators import sketches
from wattmend.queries import inputs


def approx_detect_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each site's low readings and drop event using its approximate median."""
    return sketches.approx_detect_drops(inputs.readings(spark, data_dir))


def approx_interval_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide prediction interval margins at four levels from a sketch of all baseline errors."""
    return sketches.approx_margins(inputs.readings(spark, data_dir))


def approx_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw telemetry per day and measure: value counts, missing values, reporting sites and quantiles."""
    return sketches.approx_fleet_profile(inputs.deliveries(spark, data_dir))
