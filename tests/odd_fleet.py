"""Synthetic fleet data with deliberately invalid and edge-case rows, written as a directory of the standard tables."""

from pathlib import Path

import numpy as np

from tests.builders import (
    TICKET_SCHEMA,
    at,
    make_daily_cycle,
    hourly,
    make_reading,
    save,
    make_ticket,
)
from wattmend.schemas import ISSUED_FORECAST_SCHEMA

NAN, INFINITY = float("nan"), float("inf")
LONG_SITE_ID = "région/" * 40


def _scale_demand(
    rows: list[dict], start: float, end: float, factor: float
) -> list[dict]:
    return [
        (
            row | {"demand_kwh": row["demand_kwh"] * factor}
            if at(start) <= row["timestamp"] < at(end)
            else row
        )
        for row in rows
    ]


def _add_ids_and_duplicates(rows: list[dict]) -> list[dict]:
    rows_with_ids = [
        {"reading_id": reading_id} | row for reading_id, row in enumerate(rows)
    ]
    return (
        rows_with_ids
        + [row for row in rows_with_ids[::41] if row["source_dataset"] == "north"]
        + [rows_with_ids[3]] * 300
    )


def history() -> list[dict]:
    dense_hours = np.unique(
        np.r_[np.arange(240), np.random.default_rng(1).uniform(0, 239, 700).round(3)]
    )
    sparse_rows = make_daily_cycle(
        "工場 1",
        40,
        [hour for hour in range(240) if 6 <= hour % 24 < 20],
        tariff_code="",
    )
    for row, invalid in zip(sparse_rows[::7], [None, NAN, INFINITY, -INFINITY] * 9):
        row.update(
            demand_kwh=invalid,
            temperature_c=invalid,
            solar_kw=invalid,
            battery_soc=invalid,
            is_holiday=None,
        )
    return _add_ids_and_duplicates(
        [
            *_scale_demand(make_daily_cycle("dense", 300, dense_hours), 60, 100, 0.125),
            *make_daily_cycle(
                "burst", 20, [*range(30), *np.linspace(150, 150.5, 400)], seed=2
            ),
            *_scale_demand(
                make_daily_cycle(
                    "outage", 280, range(240), seed=3, source_dataset="south"
                ),
                20,
                70,
                0.0625,
            ),
            *_scale_demand(
                make_daily_cycle(
                    "shifted", 10, range(240), seed=4, source_dataset="south"
                ),
                72,
                240,
                2.5,
            ),
            *hourly("shifted", [7.0] * 40, source_dataset="west"),
            *sparse_rows,
            *hourly("zero", [0.0] * 200 + [0.3] * 30, tariff_code=None),
            *hourly(
                "negative",
                [-4.0 - hour % 3 for hour in range(200)],
                solar_kw=-0.5,
                battery_soc=80.0,
            ),
            *hourly("silent", [None] * 230, temperature_c=None),
            *hourly("went silent", [5.0] * 20 + [None] * 200),
            *hourly("one short", [50.0] * 100 + [5.0] * 47, tariff_code="unknown"),
            *hourly(LONG_SITE_ID, [1.0, 2.0, 3.0], first_hour=237),
            *(make_reading("", 5.5, 1.0), make_reading("DENSE ", 0, 2.0)),
            *(
                make_reading(None, 4, 1.0),
                make_reading(None, 4, 2.0),
                make_reading("dense", None, 1.0),
                make_reading(None, None, None),
            ),
            *(
                make_reading("dense", 5, None),
                make_reading("dense", 6, 1.0),
                make_reading("zero", 2, 0.0, received_at=at(200)),
            ),
        ]
    )


def make_updates() -> list[dict]:
    return _add_ids_and_duplicates(
        [
            *make_daily_cycle("dense", 30, np.arange(240, 300, 0.25)),
            *make_daily_cycle("outage", 900, range(240, 300), seed=5),
            *hourly("one short", [5.0] * 48, first_hour=147),
            *hourly("newcomer", [9.0] * 10, first_hour=250, tariff_code="NEW"),
            *hourly("silent", [3.0] * 5, first_hour=250),
            *(
                make_reading("one short", 150, 50.0),
                make_reading("dense", 10, None),
                make_reading("shifted", 239, NAN),
            ),
            *(make_reading(None, 250, 1.0), make_reading("outage", None, 1.0)),
        ]
    )


def _make_tickets() -> list[dict]:
    ranges = [
        ("dense", 50.4, 90.2),
        ("dense", 80, 120),
        ("dense", 80, 120),
        ("dense", 130.1, 130.3),
        ("dense", 130.6, 130.8),
        ("dense", 235, 260),
        ("outage", -1e6, 1e6),
        ("silent", 10, 252),
        ("工場 1", 0, 30),
        ("zero", 30, 20),
        ("zero", None, 20),
        ("zero", 5, None),
        ("shifted", 5, 50, False),
        ("nowhere", 0, 10),
    ]
    return [make_ticket(100 - i, *fields) for i, fields in enumerate(ranges)]


def _make_forecasts() -> list[dict]:
    points = [
        (site, at(hour), level, level * 0.75, level * 1.25, provider, at(issued_hour))
        for site, level in (
            ("dense", 290.0),
            ("zero", 20.0),
            ("silent", 21.0),
            ("nowhere", -1.0),
        )
        for provider, issued_hour in (("b", 130.0), ("a", 130.0), ("b", 120.5))
        for hour in range(129, 154)
    ]
    points += [
        ("dense", at(140), None, 1.0, 2.0, "a", at(130)),
        ("dense", at(141), INFINITY, 1.0, 2.0, "a", at(130)),
        ("dense", at(142), 250.0, 400.0, 100.0, "a", at(130)),
        ("dense", at(143), 250.0, -INFINITY, NAN, "a", at(130)),
    ]
    rows = [
        dict(zip(ISSUED_FORECAST_SCHEMA, (forecast_id, *point)))
        for forecast_id, point in enumerate(points)
    ]
    return rows + rows[:5]


def _save_with_ids(path: Path, schema: dict[str, str], rows: list[tuple]) -> None:
    save(
        [dict(zip(schema, (row_id, *row))) for row_id, row in enumerate(rows)],
        path,
        schema,
    )


def write_tables(data_dir: Path) -> str:
    save(history(), data_dir / "meter_readings.parquet")
    save(make_updates(), data_dir / "reading_updates.parquet")
    save(_make_tickets(), data_dir / "anomaly_tickets.parquet", TICKET_SCHEMA)
    save(
        _make_forecasts(), data_dir / "issued_forecasts.parquet", ISSUED_FORECAST_SCHEMA
    )

    ascending = [100.0, 200.0, 250.0, 300.0, 350.0, 380.0, 400.0]
    outputs = [
        ascending,
        ascending[::-1],
        [-value for value in ascending],
        [],
        ascending[:6],
        [None, *ascending[1:]],
        [NAN] * 7,
    ]
    _save_with_ids(
        data_dir / "issued_quantiles.parquet",
        {
            "output_id": "bigint",
            "site_id": "string",
            "timestamp": "timestamp_ntz",
            "quantiles_kwh": "array<double>",
        },
        [
            (site, at(hour), values)
            for site in ("dense", "silent")
            for hour, values in enumerate(outputs)
        ]
        + [("dense", at(0), None)],
    )
    _save_with_ids(
        data_dir / "routing_profiles.parquet",
        {
            "profile_id": "bigint",
            "site_id": "string",
            "business_impact_score": "double",
            "volatility_score": "double",
            "preferred_model_tier": "string",
        },
        [
            ("dense", 0.9, 0.1, "heavyweight"),
            ("dense", 95.0, 0.1, "Heavyweight"),
            ("shifted", 0.85, NAN, None),
            ("zero", NAN, 0.9, "auto"),
            ("silent", 0.1, 0.8, "heavyweight"),
            ("nowhere", 0.5, None, "auto "),
        ],
    )
    _save_with_ids(
        data_dir / "fault_drills.parquet",
        {"drill_id": "bigint", "site_id": "string", "fault_kind": "string"},
        [
            ("dense", "outage"),
            ("dense", "outage"),
            ("dense", "drift"),
            ("silent", "outage"),
            ("shifted", "drift"),
        ]
        + [("zero", "Outage"), ("negative", None), ("nowhere", "drift")],
    )
    requests = [
        {"request_id": request_id, "dataset": dataset, "horizon_hours": horizon}
        for request_id, (dataset, horizon) in enumerate(
            [
                ("south", None),
                ("south", 24),
                ("south", 1),
                ("south", 168),
                ("west", 72),
                ("west", 71),
            ]
            + [("south", 0), ("north", 169), ("north", 24), ("South", 24), (None, 24)]
        )
    ]
    request_schema = {
        "request_id": "bigint",
        "dataset": "string",
        "horizon_hours": "int",
    }
    save(
        requests + requests[:2], data_dir / "forecast_requests.parquet", request_schema
    )
    return str(data_dir)
