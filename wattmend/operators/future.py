"""Future timestamps and estimated covariates for the forecast horizon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.functions.clock import calendar_columns, add_hours
from wattmend.operators.features import FILL_VALUES
from wattmend.panel import Panel
from wattmend.schemas import COVARIATES

DEFAULT_HORIZON_HOURS = 24
MAX_HORIZON_HOURS = 168


def validate_horizon(horizon_hours: int) -> None:
    if not 1 <= horizon_hours <= MAX_HORIZON_HOURS:
        raise ValueError(
            f"horizon_hours must be from 1 to {MAX_HORIZON_HOURS}, not {horizon_hours}"
        )


def get_last_timestamps(readings: Panel) -> DataFrame:
    """Return each site's latest timestamp as ``last_ts``, its forecast origin."""
    return readings.aggregate({"last_ts": F.max("timestamp")})


def build_future_grid(sites: DataFrame, horizon_hours: int | str) -> DataFrame:
    """Build one row per site and 1-based ``step``, with a ``timestamp`` that many hours after ``last_ts``.

    ``horizon_hours`` is either an integer or the name of a column of already validated horizons.
    """
    if not isinstance(horizon_hours, str):
        validate_horizon(horizon_hours)
    steps = sites.withColumn("step", F.expr(f"explode(sequence(1, {horizon_hours}))"))
    return steps.withColumn(
        "timestamp", add_hours(F.col("last_ts"), F.col("step"))
    ).drop("last_ts")


def collect_hourly_map(
    profile: DataFrame, value: Column | str, output_column: str
) -> DataFrame:
    """Collect each site's rows into a map keyed by ``hour``, so that ``site_id`` is the only join key."""
    return profile.groupBy("site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", value))).alias(output_column)
    )


def build_covariate_profiles(imputed: Panel) -> DataFrame:
    """Compute each site's ``hourly`` covariate medians and its most frequent tariff, ``usual_tariff``.

    Ties are broken by the tariff code that sorts first.
    """
    medians = imputed.medians({name: F.col(name) for name in COVARIATES}, per="hour")
    tariff_counts = imputed.aggregate({"uses": F.count("*")}, "tariff_code")
    tariff_modes = tariff_counts.groupBy("site_id").agg(
        F.expr("min(struct(-uses, tariff_code)).tariff_code AS usual_tariff")
    )
    return collect_hourly_map(medians, F.struct(*COVARIATES), "hourly").join(
        tariff_modes, "site_id"
    )


def build_future_covariates(
    imputed: Panel, profiles: DataFrame, horizon_hours: int
) -> DataFrame:
    """Build the model inputs for each site over the forecast horizon.

    Hours missing from ``profiles`` fall back to the site's overall medians. Future holidays are unknown,
    so ``is_weekend`` is used as a proxy for ``is_holiday``.
    """
    site_stats = imputed.medians(
        {name: F.col(name) for name in COVARIATES}, also={"last_ts": F.max("timestamp")}
    )
    grid = build_future_grid(
        site_stats.join(profiles, "site_id", "left"), horizon_hours
    ).withColumns(calendar_columns())
    median_exprs = {
        name: f"coalesce(hourly[hour].{name}, {name})" for name in COVARIATES
    }
    return grid.selectExpr(
        "site_id",
        "timestamp",
        "step",
        f"{median_exprs['temperature_c']} AS temperature_c",
        f"greatest({median_exprs['solar_kw']}, 0D) AS solar_kw",
        f"least(greatest({median_exprs['battery_soc']}, 0D), 1D) AS battery_soc",
        f"coalesce(usual_tariff, '{FILL_VALUES['tariff_code']}') AS tariff_code",
        "is_weekend AS is_holiday",
        "is_weekend",
        "hour",
        "day_of_week",
        "month",
    )
