"""Site scoring and routing to the lightweight or the more expensive heavyweight model tier."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.functions.values import finite_or_null
from wattmend.operators.drift import prepare_drift_inputs, drift_score
from wattmend.panel import Panel
from wattmend.scaling.joins import keep_newest
from wattmend.sources.scratch import stage

HEAVYWEIGHT = "heavyweight"
LIGHTWEIGHT = "lightweight"
AUTO = "auto"
DEFAULT_VOLATILITY = 0.5


def score_sites(
    readings: Panel,
    peer_group: Column | None = None,
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Compute each site's ``median_kwh``, ``drift_score`` and two routing scores, both from 0 to 1.

    Impact is the site's median divided by the largest median in the fleet, or in its ``peer_group`` if given.
    Volatility is the drift score capped at 1. ``extra_aggs`` are computed in the same pass.
    """
    drift_inputs, drift_aggs = prepare_drift_inputs(readings)
    aggregated = drift_inputs.medians(
        {"median_kwh": F.col("demand_kwh")}, also=drift_aggs | (extra_aggs or {})
    )
    site_stats = stage(
        aggregated.withColumn("drift_score", drift_score()).drop(*drift_aggs),
        "site-measures",
    )
    if peer_group is None:
        with_max_median = site_stats.withColumn(
            "largest_kwh", site_stats.agg(F.max("median_kwh")).scalar()
        )
    else:
        with_peer_group = site_stats.withColumn("peers", peer_group)
        max_medians = stage(
            with_peer_group.groupBy("peers").agg(
                F.max("median_kwh").alias("largest_kwh")
            ),
            "largest-sites",
        )
        with_max_median = with_peer_group.join(max_medians, "peers")
    return with_max_median.selectExpr(
        *site_stats.columns,
        "IF(median_kwh > 0, median_kwh / largest_kwh, 0D) AS business_impact_score",
        "least(coalesce(drift_score, 0D), 1D) AS volatility_score",
    )


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each site's latest manually maintained profile, with defaults applied and an ``is_valid`` flag."""
    latest = keep_newest(profiles, ["site_id"], "profile_id")
    with_defaults = latest.select(
        "site_id",
        finite_or_null("business_impact_score").alias("business_impact_score"),
        F.coalesce(finite_or_null("volatility_score"), F.lit(DEFAULT_VOLATILITY)).alias(
            "volatility_score"
        ),
        F.coalesce("preferred_model_tier", F.lit(AUTO)).alias("preferred_model_tier"),
    )
    in_range = "(business_impact_score BETWEEN 0 AND 1 AND volatility_score BETWEEN 0 AND 1) IS TRUE"
    return with_defaults.withColumn("is_valid", F.expr(in_range))


@dataclass(frozen=True)
class Router:
    """Routes a site to the heavyweight tier if its impact or volatility score meets the threshold."""

    impact_threshold: float = 0.85
    volatility_threshold: float = 0.8

    def __post_init__(self) -> None:
        if not (
            0 <= self.impact_threshold <= 1 and 0 <= self.volatility_threshold <= 1
        ):
            raise ValueError(f"thresholds must be from 0 to 1: {self}")

    def tier(self, override_column: str | None = None) -> Column:
        """Return the score-based tier, unless ``override_column`` specifies one.

        Any non-null override other than ``AUTO`` is used as is, without validation.
        """
        is_high_impact = F.col("business_impact_score") >= self.impact_threshold
        is_volatile = F.col("volatility_score") >= self.volatility_threshold
        default_tier = F.when(is_high_impact | is_volatile, HEAVYWEIGHT).otherwise(
            LIGHTWEIGHT
        )
        return (
            default_tier
            if override_column is None
            else F.coalesce(F.nullif(override_column, F.lit(AUTO)), default_tier)
        )

    def assign(self, scores: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
        """Add ``assigned_tier`` to the output of :func:`score_sites`, applying tier overrides from ``profiles``."""
        if profiles is None:
            return scores.withColumn("assigned_tier", self.tier())
        preferences = get_latest_profiles(profiles).select(
            "site_id", "preferred_model_tier"
        )
        tier = self.tier("preferred_model_tier").alias("assigned_tier")
        return scores.join(preferences, "site_id", "left").select(*scores.columns, tier)

    def route_profiles(self, profiles: DataFrame) -> DataFrame:
        """Assign tiers using only the manually maintained profiles. Invalid profiles get a null tier."""
        tier = F.when(F.col("is_valid"), self.tier("preferred_model_tier"))
        return (
            get_latest_profiles(profiles)
            .withColumn("assigned_tier", tier)
            .drop("preferred_model_tier")
        )


def sweep_impact_threshold(
    scores: DataFrame, router: Router = Router(), step_percent: int = 5
) -> DataFrame:
    """For each impact threshold, compute the share of sites and of load routed to the heavyweight tier."""
    load = "greatest(median_kwh, 0D)"
    is_volatile = f"volatility_score >= {router.volatility_threshold}D"

    def build_metrics_expr(percent: int) -> str:
        is_high_impact = f"business_impact_score >= {percent / 100}D"
        return f"""struct(
            {percent} AS threshold_percent,
            count_if({is_high_impact} OR {is_volatile}) AS heavyweight_sites,
            count_if({is_volatile} AND NOT {is_high_impact}) AS volatility_only_sites,
            try_divide(count_if({is_high_impact} OR {is_volatile}), count(*)) AS site_share,
            try_divide(sum(IF({is_high_impact} OR {is_volatile}, {load}, 0D)), sum({load})) AS load_share)"""

    metrics_exprs = ", ".join(
        build_metrics_expr(percent) for percent in range(0, 101, step_percent)
    )
    return scores.selectExpr(f"array({metrics_exprs}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
