"""Queries that backfill the streaming jobs from stored tables until all input is processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattmend.panel import Panel
from wattmend.queries import fragments as sql
from wattmend.queries import inputs
from wattmend.queries.scoring import MATCHED_POINTS_SQL
from wattmend.schemas import (
    DELIVERY_SCHEMA,
    DEMAND_COLUMNS,
    ISSUED_FORECAST_SCHEMA,
    TELEMETRY_SCHEMA,
)
from wattmend.session import run_in_parallel
from wattmend.sources.scratch import new_scratch_path
from wattmend.sources.store import TableStore
from wattmend.streaming import ingest, learning, monitors
from wattmend.streaming.feeds import FileSource

_DEMAND_FEED_COLUMNS = ("reading_id", *DEMAND_COLUMNS, "received_at")


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *columns: str,
    arrival: str = "received_at",
) -> FileSource:
    return FileSource.replay(
        inputs.table(spark, data_dir, table_name).select(*columns),
        new_scratch_path(spark, table_name),
        arrival,
    )


def _load_history_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[Panel, FileSource]:
    history, updates = run_in_parallel(
        spark,
        lambda: inputs.readings(spark, data_dir),
        lambda: _replay_feed(spark, data_dir, inputs.UPDATES, *_DEMAND_FEED_COLUMNS),
    )
    return history, updates


def _run_stream_to_completion(
    spark: SparkSession, start_query: Callable[[str], StreamingQuery], output_table: str
) -> DataFrame:
    """Run a streaming job against a new store until all input is processed, then read ``output_table``."""
    store = TableStore(spark, new_scratch_path(spark, "store"))
    start_query(store.folder).awaitTermination()
    return store.read(output_table)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries, including late rows and revisions, and return the resulting history table."""
    source = _replay_feed(spark, data_dir, inputs.HISTORY, *DELIVERY_SCHEMA)
    return _run_stream_to_completion(
        spark, partial(ingest.start_ingest, spark, source), "readings"
    ).select(*TELEMETRY_SCHEMA, "reading_id")


STREAM_INGEST_SQL = f"SELECT {sql.CANONICAL_COLUMNS}, reading_id FROM {sql.READINGS}"


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, redeliveries, invalid demand values and late rows per dataset and arrival date."""
    source = _replay_feed(
        spark, data_dir, inputs.HISTORY, *_DEMAND_FEED_COLUMNS, "source_dataset"
    )
    return _run_stream_to_completion(
        spark, partial(monitors.start_quality_monitor, spark, source), "report"
    )


STREAM_QUALITY_MONITOR_SQL = """
SELECT source_dataset, received_at::date AS arrival_date, count(*) AS row_count,
       count(*) - count(DISTINCT reading_id) AS redelivered_rows,
       count(*) FILTER (site_id IS NULL OR timestamp IS NULL) AS null_key_rows,
       count(*) FILTER (demand_kwh IS NULL OR NOT isfinite(demand_kwh) OR demand_kwh < 0) AS bad_demand_rows,
       count(*) FILTER (received_at > timestamp + INTERVAL 2 HOUR) AS late_rows, max(timestamp) AS latest_timestamp
FROM meter_readings GROUP BY ALL"""


def stream_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streamed updates with the historical medians and return the drop alerts that remain open."""
    return _run_stream_to_completion(
        spark,
        partial(
            monitors.start_drop_alerts, *_load_history_and_updates(spark, data_dir)
        ),
        "alerts",
    )


STREAM_DROP_ALERTS_SQL = f"""
SELECT site_id, baseline_kwh, count(*) AS low_rows, min(timestamp) AS start_ts,
       list(timestamp ORDER BY timestamp)[48] AS alert_ts, max(timestamp) AS end_ts
FROM {sql.UPDATES}
JOIN (SELECT site_id, median(demand_kwh) AS baseline_kwh FROM {sql.READINGS} GROUP BY site_id) USING (site_id)
WHERE demand_kwh <= baseline_kwh * 0.8::double GROUP BY ALL HAVING count(*) >= 48"""


def stream_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the updates, repairing readings that fall within a repair ticket's time range."""
    history, updates = _load_history_and_updates(spark, data_dir)
    start_query = partial(
        ingest.start_repair,
        history,
        inputs.table(spark, data_dir, inputs.TICKETS),
        updates,
    )
    return _run_stream_to_completion(spark, start_query, "healed").drop(
        "reading_id", "date"
    )


STREAM_REPAIR_SQL = f"""
SELECT site_id, timestamp, demand_kwh AS original_demand_kwh, if(was_repaired, profile_kwh, demand_kwh) AS demand_kwh,
       was_repaired
FROM (SELECT *, profile_kwh IS NOT NULL AND {sql.in_repair_ticket("u")} AS was_repaired
      FROM (SELECT *, hour(timestamp) AS hour FROM {sql.UPDATES}) u
      LEFT JOIN (SELECT site_id, hour(timestamp) AS hour, median(demand_kwh) AS profile_kwh
                 FROM {sql.READINGS} GROUP BY ALL) USING (site_id, hour))"""


def stream_site_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site drift scores, updating them after each micro-batch."""
    source = _replay_feed(spark, data_dir, inputs.HISTORY, *_DEMAND_FEED_COLUMNS)
    return _run_stream_to_completion(
        spark, partial(monitors.start_drift_scores, spark, source), "scores"
    )


STREAM_SITE_DRIFT_SQL = f"""
SELECT site_id, reading_count, last_timestamp, drift_score, coalesce(drift_score >= 0.15, false) AS is_drifting
FROM {sql.drift(sql.READINGS)}
JOIN (SELECT site_id, max(timestamp) AS last_timestamp FROM {sql.READINGS} GROUP BY site_id) USING (site_id)"""


def stream_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hourly-mean model incrementally, one micro-batch at a time."""
    source = _replay_feed(spark, data_dir, inputs.HISTORY, *_DEMAND_FEED_COLUMNS)
    return _run_stream_to_completion(
        spark, partial(learning.start_baseline_fit, spark, source), "model"
    )


STREAM_BASELINE_FIT_SQL = (
    f"SELECT site_id, hour, demand_rows, mean_kwh FROM {sql.hourly_means(sql.READINGS)}"
)


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's daily accuracy by joining streamed forecast points to streamed readings."""
    sources = run_in_parallel(
        spark,
        lambda: _replay_feed(spark, data_dir, inputs.HISTORY, *_DEMAND_FEED_COLUMNS),
        lambda: _replay_feed(
            spark,
            data_dir,
            inputs.FORECASTS,
            *ISSUED_FORECAST_SCHEMA,
            arrival="issued_at",
        ),
    )
    return _run_stream_to_completion(
        spark, partial(monitors.start_forecast_scoring, spark, *sources), "metrics"
    )


STREAM_FORECAST_SCORING_SQL = f"""
SELECT provider, timestamp::date AS forecast_date, {sql.METRICS} FROM {MATCHED_POINTS_SQL} GROUP BY ALL"""


def stream_next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features for each site's next hour from the history and the streamed updates."""
    start_query = partial(
        learning.start_next_step_features, *_load_history_and_updates(spark, data_dir)
    )
    return _run_stream_to_completion(spark, start_query, "features")


STREAM_NEXT_STEP_FEATURES_SQL = f"""
SELECT site_id, next_timestamp, recent[1] AS lag_1, recent[24] AS lag_24,
       if(list_count(recent) >= 6, list_avg(recent), NULL) AS rolling_mean_24,
       if(list_count(recent) >= 6, list_stddev_samp(recent), NULL) AS rolling_std_24
FROM (SELECT site_id, max(timestamp) + INTERVAL 1 HOUR AS next_timestamp,
             list(demand_kwh ORDER BY timestamp DESC)[:24] AS recent
      FROM {sql.MERGED_READINGS} GROUP BY site_id)"""
