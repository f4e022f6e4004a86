"""Streaming ingestion of raw or repaired readings into a table with one row per site and timestamp."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmend.functions.clock import hour_of_day, reading_date
from wattmend.operators.ranges import covered_time, mark_covered, repairable
from wattmend.operators.repair import build_audit_records, hourly_median_profile
from wattmend.panel import HAS_KEY, Panel
from wattmend.scaling.census import TimeRange
from wattmend.scaling.joins import look_up
from wattmend.scaling.sieve import BloomFilter
from wattmend.schemas import DEMAND_COLUMNS, READING_KEY, SITE_DAY_KEY, TELEMETRY_SCHEMA
from wattmend.session import run_in_parallel
from wattmend.sources.scratch import stage
from wattmend.sources.store import Snapshot, Transaction, collect_distinct_dates
from wattmend.streaming.feeds import FileSource, start_store_query

_TICKET_ANOMALY_TYPE = "operator_ticket"


def prepare_readings(
    batch_df: DataFrame, columns: Sequence[str] = DEMAND_COLUMNS
) -> DataFrame:
    """Drop rows with a null key and select ``columns``, ``reading_id`` and the derived reading ``date``."""
    return batch_df.where(HAS_KEY).select(
        *columns, "reading_id", reading_date().alias("date")
    )


def upsert_readings(txn: Transaction, table_name: str, rows: DataFrame) -> DataFrame:
    """Upsert the output of :func:`prepare_readings` into a table and return the written rows.

    The highest ``reading_id`` takes precedence, so arrival order does not matter. Each task writes its input
    rows without a shuffle; they are clustered by date only when segments are compacted.
    """
    return txn.upsert(
        table_name, rows, [*READING_KEY, "date"], "reading_id", rebalance=False
    )


def read_affected_days(incoming_df: DataFrame, tables: Snapshot) -> DataFrame:
    """Read all ``readings`` versions for the site-days in ``incoming_df``. Bloom filter false positives add whole site-days."""
    return (
        BloomFilter.of(incoming_df, SITE_DAY_KEY)
        .stored()
        .passing(tables.versions("readings", collect_distinct_dates(incoming_df)))
    )


def start_ingest(
    spark: SparkSession, feed: FileSource, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Stream into ``readings``, routing rows with no site or timestamp to ``quarantine`` by arrival date."""

    def ingest_batch(txn: Transaction, batch_df: DataFrame) -> None:
        null_key_df = batch_df.where(f"NOT ({HAS_KEY})").withColumn(
            "date", F.expr("CAST(received_at AS date)")
        )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: upsert_readings(
                txn, "readings", prepare_readings(batch_df, list(TELEMETRY_SCHEMA))
            ),
            lambda: txn.upsert(
                "quarantine", null_key_df.dropDuplicates(["reading_id"]), ["reading_id"]
            ),
        )

    return start_store_query(feed.deliveries(spark), store_dir, ingest_batch, interval)


def start_repair(
    history: Panel,
    tickets: DataFrame,
    feed: FileSource,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``healed`` table and an ``audit`` table of the repaired readings.

    Demand within a ticket's time range is replaced with the site's historical median for that hour, if available.
    """
    profile_df = stage(
        hourly_median_profile(history).where("demand_rows > 0").drop("demand_rows"),
        "profile",
    )
    profile_row_count = profile_df.count()

    def repair_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = prepare_readings(batch_df)
        dates = collect_distinct_dates(incoming_df)
        coverage_df = stage(
            covered_time(repairable(tickets), _dates_to_span(dates)), "covered-time"
        )
        flagged_df = stage(
            mark_covered(incoming_df, coverage_df, "is_covered"), "marked"
        )
        to_repair_df = flagged_df.where("is_covered").withColumn("hour", hour_of_day())
        enriched_df = look_up(
            to_repair_df,
            profile_df,
            ["site_id", "hour"],
            table_rows=profile_row_count,
            spread_by="timestamp",
        )
        combined_df = enriched_df.unionByName(
            flagged_df.where("NOT is_covered"), allowMissingColumns=True
        )
        repaired_df = combined_df.selectExpr(
            *READING_KEY,
            "demand_kwh AS original_demand_kwh",
            "IF(is_covered, coalesce(profile_demand_kwh, demand_kwh), demand_kwh) AS demand_kwh",
            "is_covered AND profile_demand_kwh IS NOT NULL AS was_repaired",
            "reading_id",
            "date",
        )
        keys_df = (
            upsert_readings(txn, "healed", repaired_df).select(*READING_KEY).distinct()
        )
        audit_df = build_audit_records(
            txn.after.read("healed", dates, keys_df), _TICKET_ANOMALY_TYPE
        )
        txn.revise(
            "audit",
            audit_df.withColumn("date", reading_date()),
            [*READING_KEY, "date"],
            keys_df,
            dates,
        )

    return start_store_query(
        feed.deliveries(history.spark).select(*DEMAND_COLUMNS, "reading_id"),
        store_dir,
        repair_batch,
        interval,
    )


def _dates_to_span(dates: Sequence[date]) -> TimeRange:
    if not dates:
        return TimeRange(None, None)
    return TimeRange(
        datetime.combine(min(dates), time.min), datetime.combine(max(dates), time.max)
    )
