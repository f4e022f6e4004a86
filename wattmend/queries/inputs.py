"""Names and readers for the standard input tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wattmend.panel import Panel
from wattmend.schemas import DEMAND_COLUMNS, TELEMETRY_SCHEMA
from wattmend.sources.tables import read_table
from wattmend.sources.telemetry import read_deliveries, resolve_dataset_path

HISTORY = "meter_readings"
UPDATES = "reading_updates"
TICKETS = "anomaly_tickets"
PROFILES = "routing_profiles"
FORECASTS = "issued_forecasts"
QUANTILES = "issued_quantiles"
DRILLS = "fault_drills"
REQUESTS = "forecast_requests"


def path(data_dir: str, table_name: str = HISTORY) -> str:
    return resolve_dataset_path(f"{table_name}.parquet", data_dir)


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, path(data_dir, table_name))


def deliveries(
    spark: SparkSession, data_dir: str, table_name: str = HISTORY
) -> DataFrame:
    """Read all rows of a telemetry table without deduplicating."""
    return read_deliveries(spark, path(data_dir, table_name))


def readings(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str] = DEMAND_COLUMNS,
    table_name: str = HISTORY,
) -> Panel:
    """Read a telemetry table, keeping the latest version of each reading."""
    return Panel.of(deliveries(spark, data_dir, table_name), columns)


def materialize_readings(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = TELEMETRY_SCHEMA
) -> Panel:
    """Materialize the deduplicated history for queries that scan it more than once."""
    return Panel.of(deliveries(spark, data_dir), columns, store=True)
