"""Incremental jobs that update stored tables with a new delivery (batch) of readings.

On its first run against a store, each job does an initial load from the history and then applies the delivery.
``history`` means all readings before that delivery, such as the table maintained by :func:`merge_delivery`.
A delivery is identified by its path and content digest. Applying it is idempotent across reruns and file
rewrites; it is reapplied whenever any of its rows change.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.functions.clock import reading_date
from wattmend.models.baseline import compute_hourly_means
from wattmend.models.boosted import BoostedForecaster, BoostedModel
from wattmend.operators.holdout import union_with_updates
from wattmend.operators.repair import detect_and_repair
from wattmend.panel import HAS_KEY, Panel, row_version
from wattmend.plans.components import BASELINE, Components
from wattmend.plans.forecast import decide_sites, review_sites
from wattmend.plans.prepare import admit
from wattmend.scaling.sieve import BloomFilter, drop_superseded
from wattmend.schemas import (
    PREDICTION_COLUMNS,
    DEMAND_COLUMNS,
    READING_KEY,
    SITE_DAY_KEY,
    TELEMETRY_SCHEMA,
)
from wattmend.sources.files import qualified
from wattmend.sources.scratch import frees_its_scratch, stage
from wattmend.sources.store import TableStore, Transaction, collect_distinct_dates
from wattmend.sources.tables import compute_content_digest
from wattmend.sources.telemetry import read_deliveries

_FIRST_LOAD = "first-load"


def _readings(spark: SparkSession, dataset: str, columns: Iterable[str]) -> Panel:
    return Panel.of(read_deliveries(spark, dataset), columns)


def _apply_delivery(
    store: TableStore, delivery: str, update_func: Callable[[Transaction], None]
) -> None:
    delivery_df = read_deliveries(store.spark, delivery)
    digest = compute_content_digest(
        delivery_df.select(*TELEMETRY_SCHEMA, row_version(delivery_df).alias("version"))
    )
    store.apply(qualified(store.spark, delivery), update_func, digest)


def merge_readings(
    spark: SparkSession,
    history: str,
    delivery: str,
    columns: Iterable[str] = TELEMETRY_SCHEMA,
) -> Panel:
    """Merge both datasets, flagging delivery rows ``is_update``. On a key conflict, the whole delivery row is kept."""
    combined_df = union_with_updates(
        read_deliveries(spark, history), read_deliveries(spark, delivery)
    )
    return Panel.of(combined_df, [*columns, "is_update"])


def merge_delivery(
    spark: SparkSession, history: str, delivery: str, store_dir: str
) -> DataFrame:
    """Upsert a delivery into the stored ``history`` table, writing only the delivery's rows.

    ``origin`` is ``history`` for rows from the initial load, and ``inserted`` or ``replaced`` for upserted rows.
    """
    store = TableStore(spark, store_dir)

    def read_deduplicated(dataset: str) -> DataFrame:
        raw_df = read_deliveries(spark, dataset)
        versioned_df = raw_df.where(HAS_KEY).select(
            *TELEMETRY_SCHEMA, row_version(raw_df).alias("version")
        )
        return drop_superseded(versioned_df, READING_KEY, "version").select(
            *TELEMETRY_SCHEMA, reading_date().alias("date")
        )

    def load_history(txn: Transaction) -> None:
        txn.upsert(
            "history",
            read_deduplicated(history).withColumn("origin", F.lit("history")),
            READING_KEY,
        )

    def upsert_delivery(txn: Transaction) -> None:
        incoming_df = stage(read_deduplicated(delivery), "delivery")
        existing_df = txn.before.read(
            "history",
            collect_distinct_dates(incoming_df),
            incoming_df.select(*READING_KEY),
            BloomFilter.of(incoming_df, SITE_DAY_KEY),
        )
        with_origin_df = incoming_df.join(
            existing_df.selectExpr(*READING_KEY, "'replaced' AS origin"),
            list(READING_KEY),
            "left",
        )
        txn.upsert(
            "history",
            with_origin_df.fillna({"origin": "inserted"}).select(*existing_df.columns),
            READING_KEY,
        )

    store.apply(_FIRST_LOAD, load_history)
    _apply_delivery(store, delivery, upsert_delivery)
    return store.read("history").select(*TELEMETRY_SCHEMA, "origin")


def refresh_decisions(
    spark: SparkSession,
    history: str,
    delivery: str,
    store_dir: str,
    components: Components = BASELINE,
) -> DataFrame:
    """Upsert the stored ``decisions`` for every site, and return a comparison with the previous decisions.

    All sites are recomputed, since a delivery can change the maximum median that every impact is relative to.
    """
    store = TableStore(spark, store_dir)

    def compute_decisions(readings: Panel) -> DataFrame:
        return decide_sites(
            detect_and_repair(readings, components.detector), components
        )

    def load_initial_decisions(txn: Transaction) -> None:
        txn.put(
            "decisions",
            compute_decisions(_readings(spark, history, components.columns)),
        )

    def upsert_decisions(txn: Transaction) -> None:
        old_df = txn.before.read("decisions")
        new_df = stage(
            compute_decisions(
                merge_readings(spark, history, delivery, components.columns)
            ),
            "decisions",
        )
        txn.put(
            "decisions",
            new_df.unionByName(
                old_df.join(new_df.select("site_id"), "site_id", "left_anti")
            ),
        )
        txn.put("changes", _compare_decisions(old_df, new_df))

    store.apply(_FIRST_LOAD, load_initial_decisions)
    _apply_delivery(store, delivery, upsert_decisions)
    return store.read("changes")


def _compare_decisions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    decision_struct = "struct(assigned_tier AS tier, action, should_retrain AS retrain)"
    joined_df = new_df.selectExpr(
        "site_id", "forecast_total_kwh", f"{decision_struct} AS new"
    ).join(old_df.selectExpr("site_id", f"{decision_struct} AS old"), "site_id", "left")
    return joined_df.selectExpr(
        "site_id",
        "CASE WHEN old IS NULL THEN 'new' WHEN old = new THEN 'same' ELSE 'changed' END AS status",
        *(
            f"{side}.{field} AS {side}_{field}"
            for field in ("tier", "action", "retrain")
            for side in ("old", "new")
        ),
        "forecast_total_kwh",
    )


def retrain_selectively(
    spark: SparkSession, history: str, delivery: str, store_dir: str
) -> DataFrame:
    """Refit the stored hourly-mean ``models`` only for new sites and those due for retraining.

    ``status`` records whether a site's model was ``added``, ``retrained`` or ``kept`` in the latest delivery.
    When a delivery is corrected, models fitted on its previous version are refitted.
    """
    store = TableStore(spark, store_dir)

    def fit_initial_models(txn: Transaction) -> None:
        readings = detect_and_repair(_readings(spark, history, DEMAND_COLUMNS)).readings
        txn.put(
            "models",
            compute_hourly_means(readings).withColumn("status", F.lit("added")),
        )
        # Track sites separately: one with only null demand has no model, but must not count as new later.
        sites_df = readings.rows.select("site_id").distinct()
        txn.upsert(
            "sites",
            sites_df.selectExpr("site_id", "'added' AS status", "'' AS fitted_on"),
            ["site_id"],
        )

    def refit_models(txn: Transaction) -> None:
        repair_result = detect_and_repair(
            merge_readings(spark, history, delivery, DEMAND_COLUMNS).drop("is_update")
        )
        sites_df = review_sites(repair_result, BASELINE).join(
            txn.before.read("sites"), "site_id", "left"
        )
        delivery_path = F.lit(qualified(spark, delivery))
        status = (
            F.when(F.isnull("fitted_on"), "added")
            .when(F.col("fitted_on") == delivery_path, F.col("status"))
            .when(F.col("should_retrain"), "retrained")
        )
        site_updates_df = sites_df.select(
            "site_id", status.alias("status"), delivery_path.alias("fitted_on")
        ).where("status IS NOT NULL")
        refit_sites_df = txn.upsert("sites", site_updates_df, ["site_id"]).drop(
            "fitted_on"
        )
        refitted_df = compute_hourly_means(
            repair_result.readings.join(refit_sites_df, "left_semi")
        ).join(refit_sites_df, "site_id")
        unchanged_df = (
            txn.before.read("models")
            .join(refit_sites_df, "site_id", "left_anti")
            .withColumn("status", F.lit("kept"))
        )
        txn.put("models", unchanged_df.unionByName(refitted_df))

    store.apply(_FIRST_LOAD, fit_initial_models)
    _apply_delivery(store, delivery, refit_models)
    return store.read("models")


@frees_its_scratch
def train_and_save(
    spark: SparkSession,
    dataset: str,
    artifact_dir: str,
    forecaster: BoostedForecaster = BoostedForecaster(),
) -> None:
    """Fit the boosted model on a dataset and save it, so that later deliveries can be scored without training."""
    forecaster.fit(admit(read_deliveries(spark, dataset))).save(artifact_dir)


def score_delivery(
    spark: SparkSession, artifact_dir: str, history: str, delivery: str
) -> DataFrame:
    """Predict each reading of a delivery one step ahead with a saved model. The history only supplies lag features."""
    model = BoostedModel.load(spark, artifact_dir)
    predictions_df = model.backtest(
        merge_readings(spark, history, delivery), F.col("is_update")
    )
    return predictions_df.select(*DEMAND_COLUMNS, "is_new_site", *PREDICTION_COLUMNS)
