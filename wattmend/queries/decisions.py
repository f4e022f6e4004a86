"""Queries for model tier routing, asset recommendations and retraining decisions."""

from pyspark.sql import DataFrame, SparkSession

from wattmend.operators import decisions
from wattmend.operators.drift import compute_site_drift
from wattmend.operators.evaluation import RUN_POINT_KEY, RUN_KEY, get_latest_points
from wattmend.operators.repair import count_events
from wattmend.operators.routing import (
    Router,
    get_latest_profiles,
    score_sites,
    sweep_impact_threshold,
)
from wattmend.queries import fragments as sql
from wattmend.queries import inputs

_RUN_POINTS_SQL = sql.points("provider, site_id, issued_at, timestamp")


def site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's impact and volatility scores from its readings and assign a tier."""
    return (
        Router()
        .assign(score_sites(inputs.readings(spark, data_dir)))
        .drop("drift_score")
    )


SITE_SCORES_SQL = f"SELECT * EXCLUDE (drift_score) FROM {sql.scores(sql.READINGS)}"


def route_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site a tier from its latest manually maintained profile, if the profile is valid."""
    return Router().route_profiles(inputs.table(spark, data_dir, inputs.PROFILES))


ROUTE_SITES_SQL = f"""
SELECT site_id, impact AS business_impact_score, volatility AS volatility_score,
       coalesce(impact BETWEEN 0 AND 1 AND volatility BETWEEN 0 AND 1, false) AS is_valid,
       CASE WHEN NOT is_valid THEN NULL WHEN preferred_model_tier <> 'auto' THEN preferred_model_tier
            WHEN impact >= 0.85 OR volatility >= 0.8 THEN 'heavyweight' ELSE 'lightweight' END AS assigned_tier
FROM (SELECT site_id, preferred_model_tier, if(isfinite(business_impact_score), business_impact_score, NULL) AS impact,
             if(isfinite(volatility_score), volatility_score, 0.5) AS volatility
      FROM {sql.PROFILES})"""


def routing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the site count and load share routed to the heavyweight tier at impact thresholds from 0 to 100%."""
    return sweep_impact_threshold(score_sites(inputs.readings(spark, data_dir)))


ROUTING_THRESHOLD_SWEEP_SQL = f"""
WITH judged AS (
    SELECT *, business_impact_score >= percent / 100 AS matters, matters OR volatility_score >= 0.8 AS heavy
    FROM (SELECT *, greatest(median_kwh, 0) AS kwh, unnest(range(0, 101, 5)) AS percent
          FROM {sql.scores(sql.READINGS)}))
SELECT percent::int AS threshold_percent, count(*) FILTER (heavy) AS heavyweight_sites,
       count(*) FILTER (heavy AND NOT matters) AS volatility_only_sites,
       heavyweight_sites / nullif(count(site_id), 0) AS site_share,
       sum(if(heavy, kwh, 0)) / nullif(sum(kwh), 0) AS load_share
FROM range(0, 101, 5) thresholds(percent) LEFT JOIN judged USING (percent) GROUP BY percent"""


def recommend_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an asset recommendation and its estimated value for each issued forecast run."""
    points = get_latest_points(
        inputs.table(spark, data_dir, inputs.FORECASTS), RUN_POINT_KEY
    )
    return decisions.recommend_assets(points, RUN_KEY)


RECOMMEND_ASSETS_SQL = f"""
SELECT *, {sql.action("forecast_total_kwh")} AS action,
       if(forecast_total_kwh > 500, 12000, 1500)::double AS estimated_value_usd,
       if(forecast_total_kwh > 500, '{decisions.EXPAND.rationale}', '{decisions.MAINTAIN.rationale}') AS rationale
FROM (SELECT provider, site_id, issued_at, count(*) AS point_count, sum(prediction_kwh) AS forecast_total_kwh
      FROM {_RUN_POINTS_SQL} GROUP BY ALL)"""


def asset_decision_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each site's latest recommendation holds across the entire prediction interval."""
    return decisions.weigh_uncertainty(
        get_latest_points(
            inputs.table(spark, data_dir, inputs.FORECASTS), RUN_POINT_KEY
        )
    )


ASSET_DECISION_UNCERTAINTY_SQL = f"""
SELECT *, CASE WHEN low_total_kwh > 500 THEN 'expand' WHEN high_total_kwh <= 500 THEN 'maintain'
               ELSE 'uncertain' END AS verdict
FROM (SELECT site_id, provider, issued_at, sum(least(prediction_kwh, lower_kwh, upper_kwh)) AS low_total_kwh,
             sum(prediction_kwh) AS forecast_total_kwh,
             sum(greatest(prediction_kwh, lower_kwh, upper_kwh)) AS high_total_kwh
      FROM {_RUN_POINTS_SQL} GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY issued_at DESC, provider) = 1"""


def decide_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which sites to retrain based on drift scores, anomaly tickets and planners' impact scores."""
    impact_scores = get_latest_profiles(
        inputs.table(spark, data_dir, inputs.PROFILES)
    ).selectExpr(
        "site_id",
        "IF(business_impact_score BETWEEN 0 AND 1, business_impact_score, NULL) AS business_impact_score",
    )
    ticket_counts = count_events(inputs.table(spark, data_dir, inputs.TICKETS))
    return decisions.RetrainPolicy().decide(
        compute_site_drift(inputs.readings(spark, data_dir)),
        ticket_counts,
        impact_scores,
    )


DECIDE_RETRAINING_SQL = f"""
SELECT *, drift_score >= 0.15 AND anomaly_count >= 1 AND business_impact_score >= 0.5 AS should_retrain,
       if(should_retrain, '{decisions.RETRAIN_REASON}', 'monitor only') AS reason,
       if(business_impact_score >= 0.85, 'high', 'normal') AS priority
FROM (SELECT site_id, coalesce(max(drift_score), 0) AS drift_score, count(ticket_id) AS anomaly_count,
             coalesce(max(rating) FILTER (rating BETWEEN 0 AND 1), 0) AS business_impact_score
      FROM (FROM {sql.drift(sql.READINGS)} UNION ALL BY NAME FROM anomaly_tickets
            UNION ALL BY NAME SELECT site_id, business_impact_score AS rating FROM {sql.PROFILES})
      GROUP BY site_id)"""
