"""Drift detection, comparing each site's recent mean with its earlier reference mean."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmend.functions.values import holds
from wattmend.panel import Panel
from wattmend.schemas import MEASURES

LOOKBACK_READINGS = 168
# Minimum score at which a site is flagged as drifting.
DRIFT_THRESHOLD = 0.15
_SHIFT_TOLERANCE = 1e-9


def shift_score() -> Column:
    """Return the relative difference of ``current_mean`` from ``reference_mean`` (absolute if the reference is 0)."""
    return F.expr(
        "abs(current_mean - reference_mean) / IF(reference_mean = 0, 1, abs(reference_mean))"
    )


def drift_score(lookback: int = LOOKBACK_READINGS) -> Column:
    """Return :func:`shift_score`, or 0 if ``reading_count`` is too low to leave any reference readings."""
    return F.when(F.col("reading_count") > lookback, shift_score()).otherwise(0.0)


def is_drifting() -> Column:
    return holds(F.col("drift_score") >= DRIFT_THRESHOLD)


def prepare_drift_inputs(
    readings: Panel, lookback: int = LOOKBACK_READINGS
) -> tuple[Panel, dict[str, Column]]:
    """Return the readings with an ``is_current`` flag, and the per-site aggregates that :func:`drift_score` needs."""
    if lookback < 1:
        raise ValueError(f"lookback must be at least 1, not {lookback}")
    return readings.mark_latest("is_current", lookback), {
        "reading_count": F.count("*"),
        "reference_mean": F.expr("avg(IF(is_current, NULL, demand_kwh))"),
        "current_mean": F.expr("avg(IF(is_current, demand_kwh, NULL))"),
    }


def compute_site_drift(readings: Panel, lookback: int = LOOKBACK_READINGS) -> DataFrame:
    """Score drift by comparing each site's latest ``lookback`` readings with all its earlier readings."""
    flagged, drift_aggs = prepare_drift_inputs(readings, lookback)
    return flagged.aggregate(drift_aggs).withColumn(
        "drift_score", drift_score(lookback)
    )


def drift_history(readings: Panel, lookback: int = LOOKBACK_READINGS) -> DataFrame:
    """Compute each site's drift score as of the end of every day on which it has readings.

    A lookback from the end of a day covers at most the last ``lookback`` readings of any day. The rest of
    each day is pre-aggregated into one row, so the window functions see a bounded number of rows per site and day.
    """
    flagged = readings.mark_latest("in_reach", lookback, per="date")
    return flagged.per_site(lambda df: _compute_daily_drift(df, lookback))


def _compute_daily_drift(flagged_df: DataFrame, lookback: int) -> DataFrame:
    partial_aggs_df = flagged_df.groupBy(
        "site_id", "date", F.expr("IF(in_reach, timestamp, NULL) AS piece")
    ).agg(
        F.expr("count(*) AS rows"),
        F.expr("count(demand_kwh) AS known"),
        F.expr("coalesce(sum(demand_kwh), 0) AS kwh"),
    )
    site_window = Window.partitionBy("site_id").orderBy(
        "date", F.asc_nulls_first("piece")
    )
    cumulative_window = site_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals_df = partial_aggs_df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("rows", "known", "kwh")}
    )
    end_of_day_df = running_totals_df.withColumns(
        {
            "earlier_known": F.lag("known", lookback).over(site_window),
            "earlier_kwh": F.lag("kwh", lookback).over(site_window),
            "next_date": F.lead("date").over(site_window),
        }
    ).where("next_date IS DISTINCT FROM date")
    means_df = end_of_day_df.selectExpr(
        "site_id",
        "date AS as_of_date",
        "rows AS reading_count",
        "try_divide(earlier_kwh, earlier_known) AS reference_mean",
        "try_divide(kwh - earlier_kwh, known - earlier_known) AS current_mean",
    )
    was_drifting = F.lag("is_drifting", 1, False).over(
        Window.partitionBy("site_id").orderBy("as_of_date")
    )
    return (
        means_df.select(
            "site_id",
            "as_of_date",
            "reading_count",
            drift_score(lookback).alias("drift_score"),
        )
        .withColumn("is_drifting", is_drifting())
        .withColumn("newly_drifting", F.col("is_drifting") & ~was_drifting)
    )


def compute_mean_shift(history: Panel, delivery: Panel) -> DataFrame:
    """Compare delivery and historical means per site and measure. A site missing from one side has mean 0 there."""

    def compute_means(readings: Panel, alias: str) -> DataFrame:
        return readings.aggregate(
            {alias: F.struct(*(F.avg(name).alias(name) for name in MEASURES))}
        )

    stack_args = ", ".join(
        f"'{name}', IF(before IS NULL, 0D, before.{name}), IF(now IS NULL, 0D, now.{name})"
        for name in MEASURES
    )
    joined_df = compute_means(history, "before").join(
        compute_means(delivery, "now"), "site_id", "full"
    )
    unpivoted_df = joined_df.selectExpr(
        "site_id",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, reference_mean, current_mean)",
    )
    score = shift_score()
    return unpivoted_df.withColumn(
        "shift_score", F.when(score < _SHIFT_TOLERANCE, 0.0).otherwise(score)
    )
