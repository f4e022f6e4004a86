"""Run a job with ``python -m wattmend`` or ``spark-submit``."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattmend.errors import InvalidInput
from wattmend.models.attention import AttentionForecaster
from wattmend.models.baseline import HourlyMeanForecaster
from wattmend.models.boosted import BoostedForecaster
from wattmend.models.quantile import QuantileForecaster
from wattmend.models.sequence import HistorySettings
from wattmend.models.shadow import ShadowExplainer
from wattmend.models.simple import (
    CalendarExplainer,
    LastSeenForecaster,
    TemperatureRegressionForecaster,
)
from wattmend.models.tiers import Tiers
from wattmend.operators.anomalies import DropDetector
from wattmend.operators.future import DEFAULT_HORIZON_HOURS, MAX_HORIZON_HOURS
from wattmend.operators.routing import Router
from wattmend.panel import Panel
from wattmend.plans import deliveries, inference, training, windows
from wattmend.plans.components import Components
from wattmend.plans.drills import publish_with_faults
from wattmend.plans.forecast import run_batch_forecast
from wattmend.plans.prepare import run_preparation
from wattmend.plans.quarantine import run_quarantine
from wattmend.plans.requests import serve_requests
from wattmend.schemas import DEMAND_COLUMNS
from wattmend.sources.tables import read_table, write_table
from wattmend.sources.telemetry import read_deliveries, resolve_dataset_path
from wattmend.streaming import ingest, learning, monitors
from wattmend.streaming.feeds import TIME_UNITS, FileSource

_FORECASTERS = {
    forecaster.name: forecaster
    for forecaster in (
        QuantileForecaster(),
        AttentionForecaster(),
        BoostedForecaster(),
        HourlyMeanForecaster(),
        LastSeenForecaster(),
        TemperatureRegressionForecaster(),
    )
}
_EXPLAINERS = {
    "shadow": ShadowExplainer(),
    "calendar": CalendarExplainer(),
    "none": None,
}
# Input path arguments, which are resolved against the data root.
_FEED_ARGS = ("feed", "readings", "forecasts")
_TABLE_ARGS = (
    "dataset",
    "history",
    "delivery",
    "requests_path",
    "telemetry_path",
    "drills_path",
    "profiles",
    "tickets",
)


def _build_components(
    spark: SparkSession,
    min_duration_hours: int,
    min_drop_fraction: float,
    impact_threshold: float,
    heavyweight: str,
    lightweight: str,
    profiles: str | None,
    explainer: str = "none",
) -> Components:
    return Components(
        detector=DropDetector(min_duration_hours, min_drop_fraction),
        router=Router(impact_threshold),
        tiers=Tiers(_FORECASTERS[heavyweight], _FORECASTERS[lightweight]),
        explainer=_EXPLAINERS[explainer],
        profiles=None if profiles is None else read_table(spark, profiles),
    )


def _forecast(
    spark: SparkSession,
    dataset: str,
    output_dir: str,
    horizon_hours: int,
    strict: bool,
    **choices,
) -> None:
    """Forecast every site, explain its demand, and recommend asset and retraining actions."""
    run_batch_forecast(
        spark,
        dataset,
        output_dir,
        horizon_hours,
        _build_components(spark, **choices),
        strict=strict,
    )


def _evaluate(
    spark: SparkSession,
    dataset: str,
    holdout_hours: int,
    artifact_dir: str | None,
    strict: bool,
    **choices,
) -> None:
    """Train both tiers, evaluate them on the holdout period, and print the run summary."""
    components = _build_components(spark, **choices)
    run = training.train_and_evaluate(
        spark, dataset, holdout_hours, artifact_dir, components, strict=strict
    )
    print(json.dumps(run.summary.first().asDict(), indent=2, default=str))


def _score(
    spark: SparkSession, artifact_dir: str, history: str, delivery: str, output_dir: str
) -> None:
    """Predict each reading of a delivery with a saved model."""
    write_table(
        deliveries.score_delivery(spark, artifact_dir, history, delivery),
        f"{output_dir}/predictions",
    )


def _make_streaming_command(
    start_query: Callable[..., StreamingQuery],
) -> Callable[..., None]:
    """Wrap a streaming job as a CLI command that converts path arguments to file sources and tables."""

    def run(
        spark: SparkSession,
        store_dir: str,
        interval: str | None,
        files_per_batch: int,
        time_unit: str,
        **paths: str,
    ) -> None:
        inputs = {
            name: FileSource(path, files_per_batch, time_unit)
            for name, path in paths.items()
            if name in _FEED_ARGS
        }
        if "tickets" in paths:
            inputs["tickets"] = read_table(spark, paths["tickets"])
        history_or_spark = (
            Panel.of(read_deliveries(spark, paths["history"]), DEMAND_COLUMNS)
            if "history" in paths
            else spark
        )
        start_query(
            history_or_spark, store_dir=store_dir, interval=interval, **inputs
        ).awaitTermination()

    run.__doc__ = start_query.__doc__
    return run


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattmend", description="Repair and forecast hourly energy telemetry."
    )
    parser.add_argument(
        "--data-root", help="the folder under which relative input paths lie"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., object], *path_args: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(job=job)
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        return command_parser

    prepare = add_command("prepare", run_preparation, "dataset", "output_dir")
    forecast = add_command("forecast", _forecast, "dataset", "output_dir")
    train = add_command("train", _evaluate, "dataset")
    backtest = add_command("backtest", _evaluate, "dataset")
    add_command("quarantine", run_quarantine, "dataset", "output_dir")
    add_command("drill", publish_with_faults, "dataset", "drills_path", "output_dir")
    add_command(
        "serve", serve_requests, "requests_path", "telemetry_path", "output_dir"
    )
    add_command("merge", deliveries.merge_delivery, "history", "delivery", "store_dir")
    add_command(
        "refresh", deliveries.refresh_decisions, "history", "delivery", "store_dir"
    )
    add_command(
        "retrain", deliveries.retrain_selectively, "history", "delivery", "store_dir"
    )
    add_command("fit", deliveries.train_and_save, "dataset", "artifact_dir")
    add_command("score", _score, "artifact_dir", "history", "delivery", "output_dir")
    add_command("fit-all", inference.train_models, "dataset", "artifact_dir")
    infer = add_command(
        "infer",
        inference.run_inference,
        "artifact_dir",
        "history",
        "delivery",
        "output_dir",
    )
    choose_window = add_command(
        "choose-window", windows.select_history_window, "dataset", "artifact_dir"
    )
    streaming_parsers = [
        add_command(
            "stream-ingest",
            _make_streaming_command(ingest.start_ingest),
            "feed",
            "store_dir",
        ),
        add_command(
            "stream-repair",
            _make_streaming_command(ingest.start_repair),
            "history",
            "tickets",
            "feed",
            "store_dir",
        ),
        add_command(
            "stream-quality",
            _make_streaming_command(monitors.start_quality_monitor),
            "feed",
            "store_dir",
        ),
        add_command(
            "stream-alerts",
            _make_streaming_command(monitors.start_drop_alerts),
            "history",
            "feed",
            "store_dir",
        ),
        add_command(
            "stream-drift",
            _make_streaming_command(monitors.start_drift_scores),
            "feed",
            "store_dir",
        ),
        add_command(
            "stream-scoring",
            _make_streaming_command(monitors.start_forecast_scoring),
            "readings",
            "forecasts",
            "store_dir",
        ),
        add_command(
            "stream-baseline",
            _make_streaming_command(learning.start_baseline_fit),
            "feed",
            "store_dir",
        ),
        add_command(
            "stream-features",
            _make_streaming_command(learning.start_next_step_features),
            "history",
            "feed",
            "store_dir",
        ),
    ]

    for subparser in streaming_parsers:
        subparser.add_argument(
            "--interval",
            help='keep running, with a batch as often as this, such as "5 minutes"',
        )
        subparser.add_argument(
            "--files-per-batch", type=int, default=FileSource.files_per_batch
        )
        subparser.add_argument(
            "--time-unit",
            choices=TIME_UNITS,
            default=FileSource.time_unit,
            help="ns for files from pandas",
        )
    for subparser in (prepare, forecast, train, backtest):
        subparser.add_argument(
            "--strict", action="store_true", help="stop on null or repeated keys"
        )
        subparser.add_argument(
            "--min-duration-hours", type=int, default=DropDetector.min_duration_hours
        )
        subparser.add_argument(
            "--min-drop-fraction", type=float, default=DropDetector.min_drop_fraction
        )
    for subparser in (forecast, train, backtest):
        subparser.add_argument(
            "--impact-threshold", type=float, default=Router.impact_threshold
        )
        subparser.add_argument(
            "--heavyweight", choices=_FORECASTERS, default=Tiers.heavyweight.name
        )
        subparser.add_argument(
            "--lightweight", choices=_FORECASTERS, default=Tiers.lightweight.name
        )
        subparser.add_argument(
            "--profiles",
            help="routing profiles whose preferred tiers overrule the router",
        )
    for subparser, default_hours in ((train, 24), (backtest, 72)):
        subparser.add_argument("--holdout-hours", type=int, default=default_hours)
        subparser.add_argument(
            "--artifact-dir", help="where to save the summary, assignments and repairs"
        )
    forecast.add_argument("--explainer", choices=_EXPLAINERS, default="shadow")
    for subparser in (forecast, infer):
        subparser.add_argument(
            "--horizon-hours",
            type=int,
            default=DEFAULT_HORIZON_HOURS,
            choices=range(1, MAX_HORIZON_HOURS + 1),
            metavar=f"1..{MAX_HORIZON_HOURS}",
        )
    choose_window.add_argument("--holdout-hours", type=int, default=24)
    choose_window.add_argument(
        "--min-window", type=int, default=HistorySettings.min_length
    )
    choose_window.add_argument(
        "--windows", type=int, nargs="+", default=windows.DEFAULT_WINDOWS
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    data_root = args.pop("data_root")
    for name in filter(args.get, (*_FEED_ARGS, *_TABLE_ARGS)):
        args[name] = resolve_dataset_path(args[name], data_root)
    try:
        job(SparkSession.builder.appName("wattmend").getOrCreate(), **args)
    except InvalidInput as error:
        raise SystemExit(f"wattmend: {error}") from error
