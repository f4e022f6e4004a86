"""Builders for small telemetry test tables. All sites and values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattmend.panel import Panel
from wattmend.schemas import DELIVERY_SCHEMA, TELEMETRY_SCHEMA, to_ddl
from wattmend.sources.telemetry import conform_to_schema

# A Monday. US daylight saving time starts the following Sunday, skipping an hour.
START = datetime(2024, 3, 4)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

TICKET_SCHEMA = {
    "ticket_id": "bigint",
    "site_id": "string",
    "start_ts": "timestamp_ntz",
    "end_ts": "timestamp_ntz",
    "should_repair": "boolean",
    "anomaly_type": "string",
}


def at(hours: float | None) -> datetime | None:
    return None if hours is None else START + timedelta(hours=hours)


def make_reading(
    site: str | None, hours: float | None, demand: float | None, **overrides
) -> dict:
    defaults = {
        "temperature_c": 15.0,
        "solar_kw": 0.0,
        "battery_soc": 0.5,
        "tariff_code": "A",
        "is_holiday": False,
    }
    metadata = {"source_dataset": "north", "received_at": at((hours or 0) + 0.25)}
    return (
        {"site_id": site, "timestamp": at(hours), "demand_kwh": demand}
        | defaults
        | metadata
        | overrides
    )


def hourly(
    site: str, demands: Iterable[float | None], first_hour: float = 0, **overrides
) -> list[dict]:
    return [
        make_reading(site, first_hour + hour, demand, **overrides)
        for hour, demand in enumerate(demands)
    ]


def make_daily_cycle(
    site: str, base_demand: float, hours: Iterable[float], seed: int = 0, **overrides
) -> list[dict]:
    """Generate daily sinusoidal demand (30% amplitude, 2% noise), rounded to 1/64 so that sums are exact."""
    rng = np.random.default_rng(seed)
    rows = []
    for hour in hours:
        seasonality = np.sin(2 * np.pi * hour / 24)
        demand = (
            round(base_demand * (1 + 0.3 * seasonality + 0.02 * rng.normal()) * 64) / 64
        )
        weather = {
            "temperature_c": round(12 + 5 * seasonality + rng.normal(), 1),
            "solar_kw": max(float(seasonality), 0.0),
        }
        rows.append(make_reading(site, float(hour), demand, **(weather | overrides)))
    return rows


def make_ticket(
    ticket_id: int,
    site: str,
    start: float | None,
    end: float | None,
    should_repair: bool = True,
) -> dict:
    return dict(
        zip(
            TICKET_SCHEMA,
            (ticket_id, site, at(start), at(end), should_repair, f"kind {ticket_id}"),
        )
    )


def make_arrow_table(
    rows: Iterable[dict], schema: Mapping[str, str] = DELIVERY_SCHEMA
) -> pa.Table:
    """Build an Arrow table, defaulting ``reading_id`` to the row index."""
    rows_with_ids = [{"reading_id": index} | row for index, row in enumerate(rows)]
    return pa.Table.from_pylist(
        rows_with_ids,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def save(
    rows: Iterable[dict], path: Path, schema: Mapping[str, str] = DELIVERY_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: Mapping[str, str] = DELIVERY_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_panel(spark: SparkSession, rows: Iterable[dict]) -> Panel:
    return Panel.of(conform_to_schema(make_df(spark, rows)), TELEMETRY_SCHEMA)


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or ("site_id", "timestamp")), ignore_index=True)
    )


def collect_column(df: DataFrame, column: str, *sort_cols: str) -> list:
    """Return one column's values ordered by ``sort_cols``, with nulls as None."""
    sort_keys = [(key, "ascending") for key in sort_cols or ("site_id", "timestamp")]
    return df.toArrow().sort_by(sort_keys)[column].to_pylist()


def collect_by_site(df: DataFrame, column: str) -> dict:
    return {row.site_id: row[column] for row in df.collect()}
