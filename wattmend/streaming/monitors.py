"""Streaming telemetry monitors for data quality, demand drops, drift and forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmend.functions.clock import reading_date
from wattmend.functions.values import alias_columns, zero_if_null
from wattmend.operators.anomalies import DropDetector
from wattmend.operators.drift import LOOKBACK_READINGS, drift_score, is_drifting
from wattmend.operators.evaluation import (
    PROVIDER_POINT_KEY,
    clean_points,
    join_actuals,
    metrics,
)
from wattmend.panel import HAS_KEY, Panel
from wattmend.scaling.joins import look_up
from wattmend.scaling.ranking import top_n_per_key
from wattmend.scaling.sieve import BloomFilter
from wattmend.schemas import (
    PREDICTION_COLUMNS,
    DEMAND_COLUMNS,
    ISSUED_FORECAST_SCHEMA,
    SITE_DAY_KEY,
)
from wattmend.session import run_in_parallel
from wattmend.sources.scratch import stage
from wattmend.sources.store import TableStore, Transaction, collect_distinct_dates
from wattmend.streaming.feeds import FileSource, start_store_query
from wattmend.streaming.ingest import (
    prepare_readings,
    upsert_readings,
    read_affected_days,
)

LATE_AFTER_HOURS = 2

_ROW_COUNT_CONDITIONS = {
    "row_count": "true",
    "redelivered_rows": "true",
    "null_key_rows": f"NOT ({HAS_KEY})",
    "bad_demand_rows": "(demand_kwh >= 0) IS NOT TRUE",
    "late_rows": f"received_at > timestamp + INTERVAL {LATE_AFTER_HOURS} HOURS",
}


def _upsert_and_read_affected_days(
    txn: Transaction, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert a micro-batch into ``readings``. Return the affected (``site_id``, ``day``) pairs and all their readings."""
    site_days_df = stage(
        upsert_readings(txn, "readings", prepare_readings(batch_df))
        .select("site_id", "date")
        .distinct(),
        "site-days",
    )
    site_counts_by_date = dict(site_days_df.groupBy("date").count().collect())
    stored_df = txn.after.read(
        "readings",
        list(site_counts_by_date),
        sieve=BloomFilter.of(site_days_df, SITE_DAY_KEY),
    )
    readings_df = look_up(
        stored_df,
        site_days_df,
        site_days_df.columns,
        table_rows=sum(site_counts_by_date.values()),
        spread_by="timestamp",
        how="semi",
    )
    return site_days_df.withColumnRenamed("date", "day"), readings_df.withColumnRenamed(
        "date", "day"
    )


def start_quality_monitor(
    spark: SparkSession, feed: FileSource, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a ``report`` of row counts and data quality issues per dataset and arrival date.

    Redeliveries are detected against the previously seen IDs in ``ledger``. They retain their original
    arrival time, so only the arrival dates in the micro-batch need to be scanned.
    """

    def update_report(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = batch_df.withColumn("date", F.expr("CAST(received_at AS date)"))
        ids_df = incoming_df.select("reading_id", "date", "source_dataset").distinct()
        if txn.before.has("ledger"):
            seen_ids_df = txn.before.read(
                "ledger", collect_distinct_dates(incoming_df), among=ids_df
            )
            ids_df = ids_df.join(seen_ids_df, ["reading_id", "date"], "left_anti")
        adjustments_df = txn.upsert("ledger", ids_df, ids_df.columns).selectExpr(
            "source_dataset", "date", "-1L AS redelivered_rows"
        )

        # Count every row as a redelivery, then subtract one for each new ID.
        indicators_df = incoming_df.selectExpr(
            "source_dataset",
            "date",
            *(
                f"bigint(({condition}) IS TRUE) AS {name}"
                for name, condition in _ROW_COUNT_CONDITIONS.items()
            ),
            "timestamp AS latest_timestamp",
        )
        report_key = ["source_dataset", "arrival_date"]
        counts_df = indicators_df.unionByName(
            adjustments_df, allowMissingColumns=True
        ).withColumnRenamed("date", "arrival_date")
        grouped_counts = txn.before.together_with(
            "report", counts_df, counts_df.select(*report_key).distinct()
        ).groupBy(*report_key)
        sum_exprs = (F.sum(name).alias(name) for name in _ROW_COUNT_CONDITIONS)
        txn.upsert(
            "report",
            grouped_counts.agg(
                *sum_exprs, F.max("latest_timestamp").alias("latest_timestamp")
            ),
            report_key,
        )

    stream_df = feed.deliveries(spark).select(
        *DEMAND_COLUMNS, "reading_id", "source_dataset", "received_at"
    )
    return start_store_query(stream_df, store_dir, update_report, interval)


def start_drop_alerts(
    history: Panel,
    feed: FileSource,
    store_dir: str,
    detector: DropDetector = DropDetector(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain open ``alerts`` for sites with enough low readings relative to their historical median.

    ``alert_ts`` is the timestamp of the low reading that reached the required count. A revision can retract
    a low reading and its alert, so a site's daily summary is recomputed whenever that day changes. The
    medians are computed once, when the store is initialized.
    """
    min_low_readings = detector.min_duration_hours

    def initialize_baselines(txn: Transaction) -> None:
        txn.put("baselines", history.medians({"baseline_kwh": F.col("demand_kwh")}))

    def update_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        site_days_df, readings_df = _upsert_and_read_affected_days(txn, batch_df)
        affected_panel = Panel.as_is(stage(readings_df, "touched"))
        low_readings_df = affected_panel.join(txn.before.read("baselines")).rows.where(
            detector.is_low("baseline_kwh")
        )
        group_key = ["site_id", "baseline_kwh", "day"]
        sites_df = site_days_df.select("site_id")
        totals_df = low_readings_df.groupBy(*group_key).agg(
            F.expr("count(*) AS low_rows"), F.expr("max(timestamp) AS end_ts")
        )
        grouped_first_lows = top_n_per_key(
            low_readings_df, group_key, F.asc("timestamp"), min_low_readings
        ).groupBy(*group_key)
        summaries_df = totals_df.join(
            grouped_first_lows.agg(
                F.expr("sort_array(collect_list(timestamp)) AS first_lows")
            ),
            group_key,
        )
        txn.revise("low_days", summaries_df, site_days_df.columns, site_days_df)

        low_days_df = txn.after.read("low_days", among=sites_df)
        earlier_days_window = (
            Window.partitionBy("site_id")
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_counts_df = low_days_df.withColumn(
            "lows_before", zero_if_null(F.sum("low_rows").over(earlier_days_window))
        )
        alerts_df = running_counts_df.groupBy("site_id", "baseline_kwh").agg(
            F.expr("sum(low_rows) AS low_rows"),
            F.expr("min(first_lows[0]) AS start_ts"),
            F.expr(
                f"min(get(first_lows, int(greatest({min_low_readings - 1} - lows_before, -1)))) AS alert_ts"
            ),
            F.expr("max(end_ts) AS end_ts"),
        )
        txn.revise(
            "alerts", alerts_df.where(detector.is_sustained()), ["site_id"], sites_df
        )

    TableStore(history.spark, store_dir).apply("history", initialize_baselines)
    return start_store_query(
        feed.deliveries(history.spark).select(*DEMAND_COLUMNS, "reading_id"),
        store_dir,
        update_alerts,
        interval,
    )


def start_drift_scores(
    spark: SparkSession,
    feed: FileSource,
    store_dir: str,
    lookback: int = LOOKBACK_READINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each site's drift score in the ``scores`` table.

    The ``days`` table has one row per site and day, holding the demand values among the site's latest ``lookback``
    readings and totals for the rest. This gives the exact score, so a micro-batch reaggregates only the affected days.
    """

    def update_scores(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = upsert_readings(txn, "readings", prepare_readings(batch_df))
        summary_key = ["site_id", "day"]
        has_summaries = txn.before.has("days")
        deliveries_df = (
            read_affected_days(incoming_df, txn.after)
            if has_summaries
            else txn.after.versions("readings")
        )
        summaries_df = _summarise_days(
            Panel.of(deliveries_df, DEMAND_COLUMNS), lookback
        ).withColumn("is_changed", F.lit(True))
        if has_summaries:
            summaries_df = stage(summaries_df, "touched-days")
            stored_df = txn.before.read(
                "days", among=summaries_df.select("site_id").distinct()
            )
            summaries_df = summaries_df.unionByName(
                stored_df.join(summaries_df, summary_key, "left_anti").withColumn(
                    "is_changed", F.lit(False)
                )
            )
        compacted_df = stage(_compact_daily_summaries(summaries_df, lookback), "days")
        txn.upsert(
            "days", compacted_df.where("is_changed").drop("is_changed"), summary_key
        )

        means_df = compacted_df.groupBy("site_id").agg(
            F.expr("sum(rows) AS reading_count"),
            F.expr("max(last_timestamp) AS last_timestamp"),
            F.expr("try_divide(sum(kwh), sum(known)) AS reference_mean"),
            F.expr(
                f"try_divide(sum({_sum_demands_expr('listed')}), sum(size(array_compact(listed)))) AS current_mean"
            ),
        )
        scores_df = means_df.select(
            "site_id",
            "reading_count",
            "last_timestamp",
            drift_score(lookback).alias("drift_score"),
        )
        txn.upsert(
            "scores", scores_df.withColumn("is_drifting", is_drifting()), ["site_id"]
        )

    return start_store_query(
        feed.deliveries(spark).select(*DEMAND_COLUMNS, "reading_id"),
        store_dir,
        update_scores,
        interval,
    )


def _sum_demands_expr(array_column: str) -> str:
    return (
        f"aggregate({array_column}, 0D, (total, demand) -> total + coalesce(demand, 0))"
    )


def _summarise_days(readings: Panel, lookback: int) -> DataFrame:
    """Collect each site-day's latest ``lookback`` demand values into ``listed``, newest first, and total the rest."""
    aggregations = {
        "rows": F.count("*"),
        "last_timestamp": F.max("timestamp"),
        "known": F.expr("count(IF(is_listed, NULL, demand_kwh))"),
        "kwh": F.expr("coalesce(sum(IF(is_listed, NULL, demand_kwh)), 0)"),
        "listed": F.expr(
            "sort_array(collect_list(IF(is_listed, (timestamp, demand_kwh), NULL)), false).demand_kwh"
        ),
    }
    flagged_panel = readings.mark_latest("is_listed", lookback, per="date")
    return flagged_panel.aggregate(aggregations, "date").withColumnRenamed(
        "date", "day"
    )


def _compact_daily_summaries(summaries_df: DataFrame, lookback: int) -> DataFrame:
    """Roll up demand values older than a site's latest ``lookback`` readings into their daily totals.

    Readings are upserted but never deleted, so these values are never needed individually again.
    """
    later_days_window = (
        Window.partitionBy("site_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_lookback = F.greatest(
        lookback - zero_if_null(F.sum("rows").over(later_days_window)), F.lit(0)
    ).cast("int")
    split_df = summaries_df.withColumn("room", remaining_lookback).withColumn(
        "moved", F.expr("slice(listed, room + 1, size(listed))")
    )
    return split_df.selectExpr(
        *("site_id", "day", "rows", "last_timestamp"),
        "known + size(array_compact(moved)) AS known",
        f"kwh + {_sum_demands_expr('moved')} AS kwh",
        "slice(listed, 1, room) AS listed",
        "is_changed OR size(moved) > 0 AS is_changed",
    )


def start_forecast_scoring(
    spark: SparkSession,
    readings: FileSource,
    forecasts: FileSource,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``metrics`` per provider and forecast date. Forecast points and actuals may arrive in either order."""
    point_columns = (*PROVIDER_POINT_KEY, *PREDICTION_COLUMNS, "point_id")
    points_df = clean_points(forecasts.read(spark, ISSUED_FORECAST_SCHEMA)).select(
        *point_columns
    )
    stream_df = (
        readings.deliveries(spark)
        .select(*DEMAND_COLUMNS, "reading_id")
        .unionByName(points_df, allowMissingColumns=True)
    )

    def update_metrics(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = batch_df.where(HAS_KEY).withColumn("date", reading_date())
        new_points_df = incoming_df.where("point_id IS NOT NULL").select(
            *point_columns, "date"
        )
        dates, *_ = run_in_parallel(
            batch_df.sparkSession,
            lambda: collect_distinct_dates(incoming_df),
            lambda: upsert_readings(
                txn,
                "readings",
                prepare_readings(batch_df.where("reading_id IS NOT NULL")),
            ),
            lambda: txn.upsert("points", new_points_df, PROVIDER_POINT_KEY, "point_id"),
        )
        site_day_filter = BloomFilter.of(
            txn.after.versions("points", dates), SITE_DAY_KEY
        )
        actuals_df = txn.after.read("readings", dates, sieve=site_day_filter)
        forecasts_df = txn.after.read("points", dates)
        matched_df = join_actuals(
            forecasts_df.where("prediction_kwh IS NOT NULL"), actuals_df
        )
        forecast_date = F.col("date").alias("forecast_date")
        metrics_df = matched_df.groupBy("provider", forecast_date).agg(
            *alias_columns(metrics())
        )
        txn.revise(
            "metrics",
            metrics_df,
            ["provider", "forecast_date"],
            incoming_df.select(forecast_date).distinct(),
        )

    return start_store_query(stream_df, store_dir, update_metrics, interval)
