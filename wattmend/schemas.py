"""Column names and types shared across the library. All timestamps are ``timestamp_ntz`` in UTC."""

from collections.abc import Iterable, Mapping

READING_KEY = ("site_id", "timestamp")
SITE_DAY_KEY = ("site_id", "date")
COVARIATES = ("temperature_c", "solar_kw", "battery_soc")
MEASURES = ("demand_kwh", *COVARIATES)

# The canonical telemetry columns, in their published order.
TELEMETRY_SCHEMA = {
    "timestamp": "timestamp_ntz",
    "site_id": "string",
    "demand_kwh": "double",
    "temperature_c": "double",
    "solar_kw": "double",
    "battery_soc": "double",
    "tariff_code": "string",
    "is_holiday": "boolean",
}

# Raw telemetry from a meter feed. For a given site and timestamp, the highest reading_id is the latest.
DELIVERY_SCHEMA = {
    "reading_id": "bigint",
    **TELEMETRY_SCHEMA,
    "source_dataset": "string",
    "received_at": "timestamp_ntz",
    "meter_note": "string",
}

# The canonical columns required by demand-only jobs.
DEMAND_COLUMNS = (*READING_KEY, "demand_kwh")

PREDICTION_COLUMNS = ("prediction_kwh", "lower_kwh", "upper_kwh")
FORECAST_COLUMNS = (*READING_KEY, "step", *PREDICTION_COLUMNS)
BACKTEST_COLUMNS = (*READING_KEY, "demand_kwh", *PREDICTION_COLUMNS)

# Forecast points from external providers. A higher point_id is newer.
ISSUED_FORECAST_SCHEMA = {
    "point_id": "bigint",
    "site_id": "string",
    "timestamp": "timestamp_ntz",
    "prediction_kwh": "double",
    "lower_kwh": "double",
    "upper_kwh": "double",
    "provider": "string",
    "issued_at": "timestamp_ntz",
}

# The levels that every quantile forecaster reports, in percent.
QUANTILE_PERCENTS = (2, 10, 25, 50, 75, 90, 98)


def to_ddl(schema: Mapping[str, str], columns: Iterable[str] | None = None) -> str:
    """Render ``schema`` as a DDL string, optionally restricted to ``columns``."""
    return ", ".join(f"{name} {schema[name]}" for name in columns or schema)
