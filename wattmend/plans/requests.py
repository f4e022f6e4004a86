"""Serve a queue of forecast requests with the hourly-mean model.

All requests are processed in one batch. Each requested dataset is validated, repaired and fitted once,
regardless of how many requests reference it, and is forecast once per distinct horizon.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.models.baseline import HourlyMeanForecaster
from wattmend.operators.decisions import EXPAND, recommend_assets
from wattmend.operators.future import (
    DEFAULT_HORIZON_HOURS,
    MAX_HORIZON_HOURS,
    get_last_timestamps,
)
from wattmend.operators.quality import key_counts, key_report
from wattmend.operators.repair import detect_and_repair
from wattmend.panel import Panel
from wattmend.plans.components import BASELINE
from wattmend.plans.forecast import RETRAIN_DECISION, review_sites
from wattmend.scaling.joins import look_up
from wattmend.schemas import DEMAND_COLUMNS, READING_KEY
from wattmend.session import run_in_parallel
from wattmend.sources.scratch import frees_its_scratch, stage
from wattmend.sources.tables import read_table, write_tables
from wattmend.sources.telemetry import read_deliveries

# Prefix site_id with the dataset internally, so that datasets sharing a site are processed independently.
_SERIES_PREFIX = "hex(dataset) || ':'"
_DATASET_FROM_SERIES = "string(unhex(substring_index(site_id, ':', 1)))"
_SITE_FROM_SERIES = "substring(site_id, instr(site_id, ':') + 1)"

_REQUEST_KEY = ["dataset", "horizon_hours"]


@dataclass(frozen=True)
class ServedRequests:
    """The outputs of :func:`serve_requests`, each read from the directory of the same name."""

    responses: DataFrame
    refused: DataFrame
    forecasts: DataFrame
    decisions: DataFrame


def validate_requests(requests: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return one row per request, with its ``status`` and all its ``issues``. Validation is strict."""
    normalized_df = requests.select("request_id", "dataset", "horizon_hours").fillna(
        {"horizon_hours": DEFAULT_HORIZON_HOURS}
    )
    dataset_report_df = key_report(key_counts(telemetry, ["dataset"]), ["dataset"])
    is_invalid_horizon = f"horizon_hours NOT BETWEEN 1 AND {MAX_HORIZON_HOURS}"
    return (
        normalized_df.distinct()
        .join(stage(dataset_report_df, "dataset-verdicts"), "dataset", "left")
        .selectExpr(
            "request_id",
            *_REQUEST_KEY,
            f"""CASE WHEN {is_invalid_horizon} THEN 'bad_horizon'
                     WHEN is_valid IS NULL THEN 'empty_input'
                     WHEN NOT is_valid THEN 'invalid_input'
                     ELSE 'ok' END AS status""",
            f"""IF({is_invalid_horizon}, array('the horizon is not from 1 to {MAX_HORIZON_HOURS} hours'), array())
                || coalesce(issues, array('there are no rows')) AS issues""",
        )
    )


@frees_its_scratch
def serve_requests(
    spark: SparkSession, requests_path: str, telemetry_path: str, output_dir: str
) -> ServedRequests:
    """Serve each request using the telemetry rows whose ``source_dataset`` matches its ``dataset``."""
    telemetry = read_deliveries(spark, telemetry_path).withColumnRenamed(
        "source_dataset", "dataset"
    )
    validated_df = stage(
        validate_requests(read_table(spark, requests_path), telemetry), "requests"
    )
    accepted_df = validated_df.where("status = 'ok'").select(
        "request_id", *_REQUEST_KEY
    )
    dataset_horizons_df = stage(
        accepted_df.groupBy("dataset").agg(
            F.expr("collect_set(horizon_hours) AS horizons")
        ),
        "orders",
    )

    prefixes_df = dataset_horizons_df.selectExpr(
        "dataset", f"{_SERIES_PREFIX} AS prefix"
    )
    requested_df = look_up(
        telemetry,
        prefixes_df,
        ["dataset"],
        table_rows=dataset_horizons_df.count(),
        spread_by=F.struct(*READING_KEY),
        how="inner",
    )
    prefixed_df = requested_df.withColumn("site_id", F.concat("prefix", "site_id"))
    repair_result = detect_and_repair(
        Panel.of(prefixed_df, DEMAND_COLUMNS), BASELINE.detector
    )
    origins_df = (
        get_last_timestamps(repair_result.readings)
        .withColumn("dataset", F.expr(_DATASET_FROM_SERIES))
        .join(dataset_horizons_df, "dataset")
    )
    site_horizons_df = origins_df.selectExpr(
        "* EXCEPT (horizons)", "explode(horizons) AS horizon_hours"
    )
    forecasts_df, sites_df = run_in_parallel(
        spark,
        lambda: stage(
            HourlyMeanForecaster()
            .fit(repair_result.readings)
            .predict_each(site_horizons_df),
            "points",
        ),
        lambda: review_sites(
            repair_result, BASELINE, peers=F.expr(_DATASET_FROM_SERIES)
        ),
    )
    recommendations_df = recommend_assets(forecasts_df, [*_REQUEST_KEY, "site_id"])
    decisions_df = stage(
        recommendations_df.join(
            sites_df.select(*RETRAIN_DECISION, "anomaly_count"), "site_id"
        ),
        "decisions",
    )

    def join_to_requests(results_df: DataFrame) -> DataFrame:
        return accepted_df.join(
            results_df.withColumn("site_id", F.expr(_SITE_FROM_SERIES)), _REQUEST_KEY
        )

    # Materialize the totals so that Spark can broadcast them, or split the skewed partition of a heavily requested dataset.
    responses_df = validated_df.join(
        stage(_aggregate_request_totals(decisions_df), "totals"), _REQUEST_KEY, "left"
    )
    outputs = {
        "responses": responses_df.selectExpr(
            "request_id", "* EXCEPT (request_id, issues)"
        ),
        "refused": validated_df.where("status != 'ok'"),
        "forecasts": join_to_requests(forecasts_df),
        "decisions": join_to_requests(decisions_df),
    }
    return ServedRequests(**write_tables(output_dir, outputs))


def _aggregate_request_totals(decisions_df: DataFrame) -> DataFrame:
    return decisions_df.groupBy(*_REQUEST_KEY).agg(
        F.expr("count(*) AS site_count"),
        F.expr("sum(anomaly_count) AS anomaly_count"),
        F.expr("sum(point_count) AS forecast_points"),
        F.expr("sum(forecast_total_kwh) AS forecast_total_kwh"),
        F.expr(f"count_if(action = '{EXPAND.action}') AS expansion_sites"),
        F.expr("count_if(should_retrain) AS retrain_sites"),
    )
