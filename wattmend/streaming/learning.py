"""Incremental updates to the baseline model and its next-step features between batch runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmend.functions.clock import hour_of_day
from wattmend.operators.features import ROLLING_MIN_PERIODS, ROLLING_READINGS
from wattmend.panel import HAS_KEY, Panel
from wattmend.scaling.joins import keep_newest
from wattmend.scaling.ranking import top_n_per_key
from wattmend.schemas import DEMAND_COLUMNS, READING_KEY
from wattmend.sources.scratch import stage
from wattmend.sources.store import TableStore, Transaction
from wattmend.streaming.feeds import FileSource, start_store_query
from wattmend.streaming.ingest import (
    prepare_readings,
    upsert_readings,
    read_affected_days,
)

# Sum demand in separate buckets by order of magnitude, so that retracting an extreme outlier after
# a revision does not destroy the floating-point precision of the normal values.
_MAGNITUDE_BUCKET_EXPR = "int(log10(greatest(abs(demand_kwh), 1)) / 4)"
# Historical rows get the lowest possible ID so that any update takes precedence.
_HISTORY_READING_ID = -(2**63)


def start_baseline_fit(
    spark: SparkSession, feed: FileSource, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the hourly-mean ``model``. Each micro-batch retracts its readings' old contributions and adds the new ones."""

    model_key = ["site_id", "hour"]

    def compute_signed_totals(deliveries_df: DataFrame, sign: int) -> DataFrame:
        aggregations = {
            "demand_rows": sign * F.count("*"),
            "kwh": sign * F.sum("demand_kwh"),
        }
        readings = Panel.of(deliveries_df, DEMAND_COLUMNS).where(
            "demand_kwh IS NOT NULL"
        )
        return readings.aggregate(
            aggregations,
            hour_of_day().alias("hour"),
            F.expr(f"{_MAGNITUDE_BUCKET_EXPR} AS magnitude"),
        )

    def update_model(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = upsert_readings(txn, "readings", prepare_readings(batch_df))
        if txn.before.has("readings"):
            stored_df = stage(read_affected_days(incoming_df, txn.before), "contested")
            grouped_deltas = (
                compute_signed_totals(incoming_df.unionByName(stored_df), 1)
                .union(compute_signed_totals(stored_df, -1))
                .groupBy(*model_key, "magnitude")
            )
            delta_df = grouped_deltas.agg(
                F.expr("sum(demand_rows) AS demand_rows"), F.expr("sum(kwh) AS kwh")
            )
        else:
            delta_df = compute_signed_totals(incoming_df, 1)

        delta_df = stage(delta_df.where("demand_rows != 0 OR kwh != 0"), "change")
        changed_keys_df = delta_df.select(*model_key)
        grouped_totals = txn.before.together_with(
            "totals", delta_df, changed_keys_df
        ).groupBy(*model_key, "magnitude")
        row_count_expr = F.expr("sum(demand_rows) AS demand_rows")
        totals_df = grouped_totals.agg(
            row_count_expr, F.expr("IF(sum(demand_rows) > 0, sum(kwh), 0) AS kwh")
        )
        upserted_df = txn.upsert("totals", totals_df, [*model_key, "magnitude"])
        means_df = upserted_df.groupBy(*model_key).agg(
            row_count_expr, F.expr("try_divide(sum(kwh), sum(demand_rows)) AS mean_kwh")
        )
        txn.upsert("model", means_df, model_key, removes="demand_rows = 0")

    return start_store_query(
        feed.deliveries(spark).select(*DEMAND_COLUMNS, "reading_id"),
        store_dir,
        update_model,
        interval,
    )


def start_next_step_features(
    history: Panel, feed: FileSource, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each site's lag ``features`` for the hour after its latest reading, without imputing nulls.

    Readings are upserted but never deleted, so the small ``recent`` table is the only state required.
    """

    def initialize_from_history(txn: Transaction) -> None:
        latest_df = history.latest(ROLLING_READINGS).rows.select(
            *DEMAND_COLUMNS, F.lit(_HISTORY_READING_ID).alias("reading_id")
        )
        txn.upsert(
            "features",
            _build_next_step_features(txn.upsert("recent", latest_df, READING_KEY)),
            ["site_id"],
        )

    def update_features(txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = batch_df.where(HAS_KEY)
        sites_df = stage(incoming_df.select("site_id").distinct(), "sites")
        merged_df = keep_newest(
            txn.before.together_with("recent", incoming_df, sites_df),
            READING_KEY,
            "reading_id",
        )
        txn.revise(
            "recent",
            top_n_per_key(
                merged_df, ["site_id"], F.desc("timestamp"), ROLLING_READINGS
            ),
            READING_KEY,
            sites_df,
        )
        txn.upsert(
            "features",
            _build_next_step_features(txn.after.read("recent", among=sites_df)),
            ["site_id"],
        )

    TableStore(history.spark, store_dir).apply("history", initialize_from_history)
    return start_store_query(
        feed.deliveries(history.spark).select(*DEMAND_COLUMNS, "reading_id"),
        store_dir,
        update_features,
        interval,
    )


def _build_next_step_features(recent_df: DataFrame) -> DataFrame:
    newest_first_expr = (
        "sort_array(collect_list(struct(timestamp, demand_kwh)), false).demand_kwh"
    )
    has_min_periods = f"count(demand_kwh) >= {ROLLING_MIN_PERIODS}"
    return recent_df.groupBy("site_id").agg(
        F.expr("max(timestamp) + INTERVAL 1 HOUR AS next_timestamp"),
        F.expr(f"get({newest_first_expr}, 0) AS lag_1"),
        F.expr(f"get({newest_first_expr}, {ROLLING_READINGS - 1}) AS lag_24"),
        F.expr(f"IF({has_min_periods}, avg(demand_kwh), NULL) AS rolling_mean_24"),
        F.expr(
            f"IF({has_min_periods}, stddev_samp(demand_kwh), NULL) AS rolling_std_24"
        ),
    )
