"""Input preparation for the sequence models: history validation, per-site scaling and lookback windows."""

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.errors import InvalidInput
from wattmend.functions.clock import calendar_columns, hours_between, timestamp_literal
from wattmend.operators.features import demand_lag_columns
from wattmend.operators.holdout import TimeSplit
from wattmend.panel import Panel
from wattmend.schemas import COVARIATES, READING_KEY
from wattmend.sources.scratch import Batches, stage_batches

# Minimum history per site and bounds on the encoder window length, all in number of readings.
MIN_HISTORY_READINGS = 30
MIN_ENCODER_LENGTH = 24
MAX_ENCODER_LENGTH = 48

_STEP_COLUMNS = (
    "demand_kwh",
    "time_idx",
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "is_holiday",
    *COVARIATES,
)
_CENTER_AND_SCALE_EXPRS = (
    "coalesce(mean, 0) AS center_kwh",
    "IF(lowest < highest AND deviation > 0, deviation, 1) AS scale_kwh",
)


def build_history_report(readings: Panel) -> DataFrame:
    """Build a single-row report of whether every site has the minimum number of readings.

    It also includes the encoder lengths supported by the sites that meet the minimum.
    """
    site_counts = readings.aggregate({"rows": F.count("*")})
    totals = site_counts.selectExpr(
        "count(*) AS site_count",
        "min(rows) AS shortest_rows",
        f"count_if(rows < {MIN_HISTORY_READINGS}) AS short_sites",
        f"min(rows) FILTER (WHERE rows >= {MIN_HISTORY_READINGS}) - 2 AS room",
    )
    return totals.selectExpr(
        "* EXCEPT (room)",
        "site_count > 0 AND short_sites = 0 AS passes",
        f"int(IF(room > {MAX_ENCODER_LENGTH}, {MAX_ENCODER_LENGTH}, room)) AS max_encoder_length",
        f"int(IF(room > {MIN_ENCODER_LENGTH}, {MIN_ENCODER_LENGTH}, room)) AS min_encoder_length",
    )


def require_min_history(readings: Panel) -> None:
    """Raise ``InvalidInput`` if there are no sites or any site has too few readings for a sequence model."""
    report = build_history_report(readings).first()
    if report.site_count == 0:
        raise InvalidInput(["there are no sites"])
    if not report.passes:
        raise InvalidInput(
            [
                f"{report.short_sites} sites have fewer than {MIN_HISTORY_READINGS} readings"
            ]
        )


def _demand_stats(demand: Column) -> dict[str, Column]:
    agg_funcs = {
        "mean": F.avg,
        "deviation": F.stddev_samp,
        "lowest": F.min,
        "highest": F.max,
    }
    return {name: agg_func(demand) for name, agg_func in agg_funcs.items()}


def compute_site_scales(readings: Panel) -> DataFrame:
    """Compute each site's ``center_kwh``, ``scale_kwh`` and non-null demand count, ``demand_rows``."""
    site_stats = readings.aggregate(
        {"demand_rows": F.count("demand_kwh"), **_demand_stats(F.col("demand_kwh"))}
    )
    return site_stats.selectExpr("site_id", "demand_rows", *_CENTER_AND_SCALE_EXPRS)


def normalize_by_site(split: TimeSplit) -> DataFrame:
    """Standardize train and test demand per site, using statistics from the training set only."""
    flagged = split.readings.with_columns({"is_train": ~split.is_held_out})
    with_stats = flagged.with_aggregates(
        _demand_stats(F.expr("IF(is_train, demand_kwh, NULL)"))
    )
    return with_stats.rows.selectExpr(
        *READING_KEY,
        "is_train",
        *_CENTER_AND_SCALE_EXPRS,
        "(demand_kwh - center_kwh) / scale_kwh AS scaled_demand",
    )


def time_index(origin: datetime | None) -> Column:
    """Return the hours from ``origin`` to each reading's timestamp, rounded down."""
    return F.floor(hours_between(timestamp_literal(origin), F.col("timestamp"))).cast(
        "bigint"
    )


def build_encoder_steps(imputed: Panel) -> Panel:
    """Build all samples in compact form: one time step per reading, with a summary of its lookback window.

    ``is_sample`` flags readings with non-null demand and at least ``MIN_ENCODER_LENGTH`` preceding readings.
    """

    def build_window_columns(window_spec: str) -> dict[str, Column]:
        over_clause = f"OVER ({window_spec})"
        return demand_lag_columns(window_spec, MAX_ENCODER_LENGTH) | {
            "encoder_length": F.expr(
                f"least(row_number() {over_clause} - 1, {MAX_ENCODER_LENGTH})"
            ),
            "window_start_ts": F.expr(
                f"coalesce(lag(timestamp, {MAX_ENCODER_LENGTH}) {over_clause}, min(timestamp) {over_clause})"
            ),
        }

    weighted_terms = [
        f"coalesce(back_{n + 1}, 0) * (encoder_length - {n}D)"
        for n in range(MAX_ENCODER_LENGTH)
    ]
    indexed = imputed.with_columns(
        {"time_idx": time_index(imputed.span().first), **calendar_columns()}
    )
    return (
        indexed.sorted_by_site()
        .with_trailing(MAX_ENCODER_LENGTH, build_window_columns)
        .select(
            *READING_KEY,
            "tariff_code",
            *_STEP_COLUMNS,
            "encoder_length",
            "window_start_ts",
            F.expr("int(known) AS known_steps"),
            F.expr(" + ".join(weighted_terms)).alias("weighted_sum_kwh"),
            F.expr(
                f"demand_kwh IS NOT NULL AND encoder_length >= {MIN_ENCODER_LENGTH} AS is_sample"
            ),
        )
    )


def _demand_summary(
    demand: np.ndarray, target_indices: np.ndarray, window_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the non-missing count and weighted sum of demand in the window before each target index.

    Missing values in ``demand`` are represented as NaN.
    """
    cumulative_count = np.r_[0, np.cumsum(~np.isnan(demand))].astype(np.int32)
    filled = np.nan_to_num(demand)
    weighted_sum = np.zeros(len(target_indices))
    for offset in range(MAX_ENCODER_LENGTH):
        weighted_sum += filled.take(
            target_indices - offset - 1, mode="clip"
        ) * np.maximum(window_lengths - offset, 0)
    return {
        "known_steps": cumulative_count[target_indices]
        - cumulative_count[target_indices - window_lengths],
        "weighted_sum_kwh": weighted_sum,
    }


def expand_samples(steps: Panel) -> DataFrame:
    """Expand :func:`build_encoder_steps` to one row per sample, with ``target_kwh`` and its ``steps``, oldest first.

    Each task writes its samples to scratch storage as Parquet, and the returned DataFrame reads those files.
    Tasks also aggregate each window's demand while it is in memory, which avoids a Spark ``lag`` per step.
    """
    template_df = steps.regular.withColumn(
        "steps", F.array(F.struct(*_STEP_COLUMNS))
    ).drop("is_sample")
    columns = template_df.columns
    schema = template_df.withColumnRenamed("demand_kwh", "target_kwh").schema

    def build_windows(batches: Batches) -> Batches:
        lookback_buffer = []
        for batch in batches:
            series = pa.concat_arrays(
                [*lookback_buffer, batch.select(_STEP_COLUMNS).to_struct_array()]
            )
            lookback_buffer = [series[-MAX_ENCODER_LENGTH:]]
            sample_indices = np.flatnonzero(
                batch["is_sample"].to_numpy(zero_copy_only=False)
            )
            window_lengths = np.minimum(
                batch["position"].to_numpy()[sample_indices], MAX_ENCODER_LENGTH
            )
            offsets = np.r_[0, window_lengths.cumsum()]
            target_indices = sample_indices + len(series) - len(batch)
            step_indices = np.repeat(
                target_indices - offsets[1:], window_lengths
            ) + np.arange(offsets[-1])
            samples = dict(zip(batch.column_names, batch.take(sample_indices).columns))
            samples |= _demand_summary(
                series.field("demand_kwh").to_numpy(zero_copy_only=False),
                target_indices,
                window_lengths,
            )
            samples["steps"] = pa.ListArray.from_arrays(
                offsets, series.take(step_indices)
            )
            yield pa.record_batch(
                [samples[name] for name in columns], names=schema.names
            )

    ordered = steps.drop("known_steps", "weighted_sum_kwh").in_sequence(
        MAX_ENCODER_LENGTH
    )
    flagged = ordered.withColumn("is_sample", F.expr("is_sample AND NOT is_context"))
    return stage_batches(flagged, build_windows, schema, "samples")
