"""End-to-end job tests covering outputs, invalid input, pluggable models and reruns."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest

from tests import odd_fleet
from tests.builders import (
    at,
    collect_column,
    make_daily_cycle,
    hourly,
    to_sorted_pandas,
    make_panel,
    make_reading,
    save,
)
from wattmend import cli
from wattmend.models.boosted import BoostedForecaster, BoostedModel
from wattmend.models.boosting import BoostingSettings
from wattmend.models.simple import (
    CalendarExplainer,
    LastSeenForecaster,
    TemperatureRegressionForecaster,
)
from wattmend.operators.features import FEATURES
from wattmend.plans import deliveries
from wattmend.plans.quarantine import run_quarantine
from wattmend.plans.requests import serve_requests
from wattmend.schemas import TELEMETRY_SCHEMA

# These tests only check how the components are wired together, so small models are enough.
SMALL_FOREST_SETTINGS = BoostingSettings(
    trees=20, depth=2, seed=7, learning_rate=0.3, trees_in_flight=20
)


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    rows = [
        *make_daily_cycle("large", 200, range(140)),
        *hourly("outage", [10.0] * 40 + [1.0] * 50 + [10.0] * 50),
        *hourly("large but new", [200.0] * 10, first_hour=60),
        *(make_reading("large", 3, 210.0), make_reading(None, 3, 1.0)),
    ]
    return save(rows, tmp_path_factory.mktemp("jobs") / "fleet.parquet")


def test_cli_exits_with_clear_message_on_invalid_input(spark, dataset, tmp_path):
    with pytest.raises(SystemExit, match="no site_id"):
        cli.main(["prepare", dataset, str(tmp_path), "--strict"])


def test_each_request_returns_forecasts_or_all_validation_issues(spark, tmp_path):
    data_dir = odd_fleet.write_tables(tmp_path)
    result = serve_requests(
        spark,
        f"{data_dir}/forecast_requests.parquet",
        f"{data_dir}/meter_readings.parquet",
        str(tmp_path / "out"),
    )
    assert dict(result.forecasts.groupBy("request_id").count().collect()) == {
        0: 48,
        1: 48,
        2: 2,
        3: 336,
        4: 72,
        5: 71,
    }
    assert collect_column(
        result.decisions.where("request_id = 0"), "site_id", "site_id"
    ) == ["outage", "shifted"]
    assert {row.request_id: len(row.issues) for row in result.refused.collect()} == {
        6: 1,
        7: 4,
        8: 3,
        9: 1,
        10: 1,
    }


def test_deliveries_are_merged_idempotently_and_in_order(spark, tmp_path):
    history_path = save(
        [make_reading("a", 0, 1.0), make_reading("a", 30, 2.0, reading_id=99)],
        tmp_path / "history.parquet",
    )
    first_path = save(
        [make_reading("a", 30, None), make_reading("a", 31, 3.0)],
        tmp_path / "first.parquet",
    )
    second_path = save([make_reading("a", 60, 4.0)], tmp_path / "second.parquet")
    for delivery_path in (first_path, first_path, second_path):
        merged_df = deliveries.merge_delivery(
            spark, history_path, delivery_path, str(tmp_path / "store")
        )
    assert collect_column(merged_df, "demand_kwh") == [1.0, None, 3.0, 4.0]
    assert collect_column(merged_df, "origin") == [
        "history",
        "replaced",
        "inserted",
        "inserted",
    ]


def test_scores_delivery_with_saved_model(spark, dataset, tmp_path):
    delivery_path = save(
        make_daily_cycle("large", 200, range(140, 150)) + hourly("new", [None]),
        tmp_path / "delivery.parquet",
    )
    deliveries.train_and_save(
        spark,
        dataset,
        str(tmp_path / "model"),
        BoostedForecaster(SMALL_FOREST_SETTINGS),
    )
    model = BoostedModel.load(spark, str(tmp_path / "model"))
    scored_pdf = to_sorted_pandas(
        deliveries.score_delivery(
            spark, str(tmp_path / "model"), dataset, delivery_path
        )
    )
    assert list(scored_pdf.is_new_site) == [False] * 10 + [True]
    np.testing.assert_allclose(
        scored_pdf.upper_kwh - scored_pdf.prediction_kwh, model.margin_kwh
    )


def test_quarantine_requires_only_canonical_columns(spark, tmp_path):
    rows = [
        *[make_reading("a", 0, 1.0)] * 2,
        make_reading("a", 1, 2.0),
        make_reading("a", 1, 3.0),
        *[make_reading(None, 1, 1.0)] * 2,
    ]
    records = run_quarantine(
        spark,
        save(rows, tmp_path / "plain.parquet", TELEMETRY_SCHEMA),
        str(tmp_path / "out"),
    )
    assert records.accepted.columns == list(TELEMETRY_SCHEMA) and collect_column(
        records.accepted, "timestamp"
    ) == [at(0), at(1)]
    assert dict(records.quarantine.select("reason", "copies").collect()) == {
        "superseded": 1,
        "null_site_id": 2,
    }
