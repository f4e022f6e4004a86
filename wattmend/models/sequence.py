"""Shared code for the costly tier's sequence models. Each is a global model across all sites that takes a
window of past readings, scaled per site, and predicts seven quantiles of the next demand.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.errors import InsufficientHistoryError
from wattmend.functions.clock import calendar_columns, clock_hour
from wattmend.functions.values import alias_columns
from wattmend.models.blocks import Arrays, BlockTable, to_list_column, to_matrix
from wattmend.models.rollout import Windows, roll_forward
from wattmend.models.training_set import TrainingSet
from wattmend.operators.evaluation import quantile_band
from wattmend.operators.features import FeatureEncoder, impute_covariates
from wattmend.operators.future import build_future_covariates
from wattmend.operators.sequences import (
    MAX_ENCODER_LENGTH,
    MIN_ENCODER_LENGTH,
    MIN_HISTORY_READINGS,
    compute_site_scales,
    time_index,
)
from wattmend.panel import Panel
from wattmend.scaling.census import TimeRange
from wattmend.schemas import (
    COVARIATES,
    DEMAND_COLUMNS,
    READING_KEY,
    QUANTILE_PERCENTS,
    TELEMETRY_SCHEMA,
    to_ddl,
)
from wattmend.session import run_in_parallel
from wattmend.sources.artifacts import load_artifact, save_artifact
from wattmend.sources.scratch import scratch_scope, stage

_log = logging.getLogger(__name__)

QUANTILE_LEVELS = np.array(QUANTILE_PERCENTS) / 100
_MEDIAN_INDEX = QUANTILE_PERCENTS.index(50)

# Input channels: those known ahead of time and, with the scaled demand, the networks' full input per reading.
_CALENDAR_CHANNELS = (
    "clock_hour",
    "trend",
    "hour",
    "day_of_week",
    "month",
    "is_holiday",
)
_KNOWN_CHANNELS = (
    *_CALENDAR_CHANNELS,
    *COVARIATES,
    "tariff_code_num",
    "center_kwh",
    "scale_kwh",
)
_CHANNELS = ("scaled_demand", *_KNOWN_CHANNELS)
# Per-site offsets added to each scaled quantile when site_identity is enabled.
_SITE_EFFECT_COLUMNS = tuple(f"effect_q{percent:02d}" for percent in QUANTILE_PERCENTS)
# Soft lower bound on residual magnitude when fitting site effects, which keeps the update finite.
_EFFECT_SMOOTHING = 0.01
# Number of consecutive readings from a site that are assigned to the same training shard.
_RUN_READINGS = 1024

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class HistorySettings:
    """Settings for the history available to a sequence model.

    The model reads up to ``max_length`` preceding readings and trains on readings with at least ``min_length``
    of them. ``time_index`` adds the hours since the first training reading as an input. ``site_identity`` fits
    a per-site offset for every quantile, stored in the same table as the site's scale.
    """

    max_length: int = MAX_ENCODER_LENGTH
    min_length: int = MIN_ENCODER_LENGTH
    time_index: bool = False
    site_identity: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.min_length <= self.max_length:
            raise ValueError(
                f"a window of {self.max_length} readings cannot have {self.min_length} as its minimum"
            )


class Network(Protocol):
    weights: Weights

    def __call__(self, windows: Windows) -> np.ndarray:
        """Return each sample's scaled quantiles at ``QUANTILE_LEVELS``, followed by any additional outputs."""


def _reading_feature_rows(channels: dict[str, np.ndarray]) -> Arrays:
    angle = channels["hour"] * (2 * np.pi / 24)
    return (
        np.sin(angle),
        np.cos(angle),
        channels["day_of_week"] >= 5,
        channels["is_holiday"],
        np.tanh((channels["temperature_c"] - 15) / 20),
        np.tanh(channels["solar_kw"] / channels["scale_kwh"] / 2),
        np.clip(channels["battery_soc"], 0, 1),
    )


def reading_features(channels: dict[str, np.ndarray]) -> np.ndarray:
    """Build calendar and covariate features per reading, bounded so that a faulty sensor cannot dominate."""
    return np.array(_reading_feature_rows(channels), np.float32).T


def target_features(windows: Windows) -> np.ndarray:
    """Build the features known ahead of time for each sample's target reading and site, excluding the tariff."""
    target_channels = {name: windows.now(name) for name in _KNOWN_CHANNELS}
    hour = target_channels["hour"].astype(np.intp)
    month = target_channels["month"].astype(np.intp)
    cycles = (hour, 12), (hour, 8), (month, 12)
    feature_rows = (
        *_reading_feature_rows(target_channels),
        *(
            trig_fn(np.arange(24) / period * (2 * np.pi))[index]
            for trig_fn in (np.sin, np.cos)
            for index, period in cycles
        ),
        *(target_channels["day_of_week"] == day for day in range(7)),
        np.tanh(target_channels["trend"]),
        np.arcsinh(target_channels["center_kwh"]) / 5,
        np.arcsinh(target_channels["scale_kwh"]) / 5,
        windows.length / windows.lookback,
    )
    return np.array(feature_rows, np.float32).T


def get_tariff_codes(windows: Windows) -> np.ndarray:
    """Return each target's tariff code. Unseen tariffs map to -1, so per-tariff weights end with a row of zeros."""
    return windows.now("tariff_code_num").astype(np.intp)


def block_windows(block: Arrays) -> Windows:
    """Convert a training block to :class:`Windows`."""
    channels, target, length, lookback = block
    return Windows(
        dict(zip((*_CHANNELS, *_SITE_EFFECT_COLUMNS), channels)),
        target,
        length,
        int(lookback),
    )


def _iter_target_blocks(
    batches: Iterable[pa.RecordBatch], channel_names: Sequence[str], lookback: int
) -> Iterator[tuple[pa.RecordBatch, Arrays]]:
    """Yield each ``Panel.in_sequence`` batch's target rows and block, carrying over context from earlier batches."""
    channels = np.empty((len(channel_names), 0))
    for batch in batches:
        carryover = channels[:, -lookback:]
        channels = np.hstack([carryover, to_matrix(batch, channel_names)])
        target_indices = np.flatnonzero(
            batch["is_target"].to_numpy(zero_copy_only=False)
        )
        if len(target_indices):
            length = np.minimum(batch["position"].to_numpy()[target_indices], lookback)
            yield batch.take(target_indices), (
                channels,
                target_indices + carryover.shape[1],
                length,
                np.array(lookback),
            )


def _scaled_quantiles(windows: Windows, outputs: np.ndarray) -> np.ndarray:
    """Add any site effects to the network's quantiles, then sort them to prevent quantile crossing."""
    quantiles = outputs[:, : len(QUANTILE_LEVELS)]
    if _SITE_EFFECT_COLUMNS[0] in windows.series:
        quantiles = quantiles + np.column_stack(
            [windows.now(name) for name in _SITE_EFFECT_COLUMNS]
        )
    return np.sort(quantiles, axis=1)


def _unscale_to_kwh(windows: Windows, scaled: np.ndarray) -> np.ndarray:
    return (
        windows.now("center_kwh")[:, None] + windows.now("scale_kwh")[:, None] * scaled
    )


@dataclass(frozen=True)
class SequenceInputs:
    """Preprocessing state fixed at training time: per-site scales and effects, tariff codes, covariate imputation
    values and profiles, and the training ``period`` if the time index is enabled."""

    history: HistorySettings
    scales: DataFrame
    encoder: FeatureEncoder
    profiles: DataFrame
    period: TimeRange | None
    min_demands: int = MIN_HISTORY_READINGS

    @classmethod
    def fit(cls, training_set: TrainingSet, history: HistorySettings) -> SequenceInputs:
        readings = training_set.readings
        scales_df, encoder = run_in_parallel(
            readings.spark,
            lambda: stage(compute_site_scales(readings), "scales"),
            lambda: training_set.encoder,
        )
        return cls(
            history,
            scales_df,
            encoder,
            training_set.profiles,
            readings.span() if history.time_index else None,
        )

    @property
    def accepted(self) -> DataFrame:
        return self.scales.where(f"demand_rows >= {self.min_demands}").drop(
            "demand_rows"
        )

    @property
    def left_out(self) -> DataFrame:
        """The sites excluded for insufficient history, with their ``demand_rows``."""
        return self.scales.where(f"demand_rows < {self.min_demands}").select(
            "site_id", "demand_rows"
        )

    @property
    def channels(self) -> list[str]:
        """The channel names: scaled demand first, then the channels known ahead of time."""
        return [
            *_CHANNELS,
            *(name for name in _SITE_EFFECT_COLUMNS if name in self.scales.columns),
        ]

    def with_known_channels(self, df: DataFrame) -> DataFrame:
        """Add the channels known ahead of time as doubles. ``df`` must be imputed and joined to :attr:`accepted`."""
        trend = F.lit(0)
        if self.period:
            period_hours = max(
                (self.period.last - self.period.first) / timedelta(hours=1), 1
            )
            trend = time_index(self.period.first) / period_hours - 0.5
        encoded_df = self.encoder.codes.encode_tariffs(df)
        features_df = encoded_df.withColumns(
            {"clock_hour": clock_hour(), "trend": trend, **calendar_columns()}
        )
        return features_df.withColumns(
            {name: F.expr(f"double({name})") for name in _KNOWN_CHANNELS}
        )

    def prepare(self, readings: Panel) -> Panel:
        """Filter the readings to accepted sites and add all channels."""
        with_scales = impute_covariates(readings, self.encoder.temperature_c).join(
            self.accepted, "inner"
        )
        scaled_demand = F.expr("(demand_kwh - center_kwh) / scale_kwh")
        return with_scales.transform(self.with_known_channels).with_columns(
            {"scaled_demand": scaled_demand}
        )

    def sequences(self, readings: Panel, is_target: Column) -> DataFrame:
        """Build input for :func:`_iter_target_blocks`: the target rows and only the context their windows need."""
        required_readings = readings.with_columns({"is_target": is_target}).up_to(
            "is_target", self.history.max_length
        )
        sequences_df = (
            self.prepare(required_readings)
            .select(*DEMAND_COLUMNS, "is_target", *self.channels)
            .in_sequence(self.history.max_length)
        )
        return sequences_df.withColumn(
            "is_target", F.expr("is_target IS TRUE AND NOT is_context")
        )

    def training_sequences(self, readings: Panel) -> DataFrame:
        """Build input for :func:`_iter_target_blocks` with every training sample marked as a target."""
        sequences_df = (
            self.prepare(readings)
            .select(*DEMAND_COLUMNS, *self.channels)
            .in_sequence(self.history.max_length)
        )
        return sequences_df.withColumn("is_target", self._is_sample())

    def blocks(
        self, readings: Panel, extend_block: Callable[[Arrays], Arrays] = tuple
    ) -> BlockTable:
        """Pack all training samples into blocks, for fits that only sum over samples.

        ``extend_block`` appends arrays to each block.
        """
        lookback = self.history.max_length

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            return (
                extend_block(block)
                for _, block in _iter_target_blocks(batches, _CHANNELS, lookback)
            )

        samples_df = self.training_sequences(readings).select(
            "is_target", "position", *_CHANNELS
        )
        return BlockTable.pack(samples_df, to_blocks, readings.census.rows)

    def shards(self, readings: Panel, samples_per_shard: int) -> BlockTable:
        """Shard all training samples into blocks of about ``samples_per_shard``, for order-dependent fits.

        Shard assignment and sample order depend only on the sample keys and the number of non-null demands.
        Each site is hash-partitioned in runs, each prefixed with copies of the readings its first windows need.
        """
        lookback = self.history.max_length

        def to_block(table: pa.Table) -> Iterator[Arrays]:
            sorted_table = table.sort_by(
                [(name, "ascending") for name in ("site_id", "run", "position")]
            )
            return (
                block
                for _, block in _iter_target_blocks(
                    sorted_table.combine_chunks().to_batches(), _CHANNELS, lookback
                )
            )

        total_demand_rows = (
            self.scales.where(f"demand_rows >= {self.min_demands}")
            .agg(F.sum("demand_rows"))
            .first()[0]
        )
        num_shards = math.ceil(total_demand_rows / samples_per_shard)
        run_ids = F.expr(
            f"explode(sequence(position div {_RUN_READINGS}, (position + {lookback}) div {_RUN_READINGS}))"
        )
        runs_df = self.prepare(readings).with_position().rows.withColumn("run", run_ids)
        samples_df = runs_df.withColumn(
            "is_context", F.expr(f"run > position div {_RUN_READINGS}")
        ).select(
            F.expr(f"int(pmod(xxhash64(site_id, run), {num_shards})) AS shard"),
            self._is_sample().alias("is_target"),
            *("site_id", "run", "position", *_CHANNELS),
        )
        return BlockTable.by_shard(samples_df, to_block, num_shards)

    def _is_sample(self) -> Column:
        return F.expr(
            f"demand_kwh IS NOT NULL AND NOT is_context AND position >= {self.history.min_length}"
        )


def fit_sequence_model(
    training_set: TrainingSet,
    history: HistorySettings,
    train_fn: Callable[[SequenceInputs, Panel], Network],
) -> SequenceModel:
    """Fit a network with ``train_fn`` on the samples of all sites with enough history."""
    readings = training_set.readings
    inputs = SequenceInputs.fit(training_set, history)
    num_sites, num_excluded, max_demand_rows = inputs.scales.selectExpr(
        "count(*)",
        f"count_if(demand_rows < {MIN_HISTORY_READINGS})",
        "coalesce(max(demand_rows), 0)",
    ).first()
    if max_demand_rows < (
        required_rows := max(MIN_HISTORY_READINGS, history.min_length + 1)
    ):
        raise InsufficientHistoryError(
            [f"no site has {required_rows} readings with demand"]
        )
    if num_excluded:
        _log.warning(
            "%d of %d sites have too short a history for the sequence model",
            num_excluded,
            num_sites,
        )

    with scratch_scope(readings.spark):
        model = SequenceModel(train_fn(inputs, readings), inputs)
    if not history.site_identity:
        return model
    num_sites = inputs.scales.join(
        _fit_site_effects(model.fitted_quantiles(readings)), "site_id", "left"
    )
    return replace(
        model,
        inputs=replace(
            inputs, scales=stage(num_sites.fillna(0.0, _SITE_EFFECT_COLUMNS), "scales")
        ),
    )


def _fit_site_effects(fitted_df: DataFrame) -> DataFrame:
    """Estimate each site's residual quantiles with one reweighted least-squares step from the global model."""
    effects = []
    for i, (name, level) in enumerate(
        zip(_SITE_EFFECT_COLUMNS, QUANTILE_LEVELS.tolist())
    ):
        residual = F.expr(f"(demand_kwh - quantiles_kwh[{i}]) / scale_kwh")
        weight = 0.5 / F.hypot(residual, F.lit(_EFFECT_SMOOTHING))
        effects.append(
            (F.sum(residual * weight + level - 0.5) / F.sum(weight)).alias(name)
        )
    return fitted_df.groupBy("site_id").agg(*effects)


@dataclass(frozen=True)
class SequenceModel:
    """A fitted network and its preprocessing state. The point forecast is the median and is not clamped."""

    network: Network
    inputs: SequenceInputs

    @property
    def accepted_sites(self) -> DataFrame:
        return self.inputs.accepted.select("site_id")

    def including_short_histories(self) -> SequenceModel:
        """Return a copy that also serves the sites excluded from training, using whatever history they have."""
        return replace(self, inputs=replace(self.inputs, min_demands=0))

    def fitted_quantiles(self, readings: Panel) -> DataFrame:
        """Predict ``quantiles_kwh`` for every reading that qualifies as a training sample."""
        return self._score(self.inputs.training_sequences(readings))

    def backtest(self, readings: Panel, is_target: Column) -> DataFrame:
        return self.backtest_quantiles(readings, is_target).select(
            *DEMAND_COLUMNS, *alias_columns(quantile_band())
        )

    def backtest_quantiles(self, readings: Panel, is_target: Column) -> DataFrame:
        """Predict ``quantiles_kwh`` for readings matching ``is_target``, with the ``encoder_length`` used for each."""
        return self._score(self.inputs.sequences(readings, is_target))

    def predict(self, readings: Panel, horizon_hours: int) -> DataFrame:
        return self.forecast_quantiles(readings, horizon_hours).select(
            *READING_KEY, "step", *alias_columns(quantile_band())
        )

    def forecast_quantiles(self, readings: Panel, horizon_hours: int) -> DataFrame:
        """Forecast ``quantiles_kwh`` per site and step, with any additional network outputs in ``details``."""
        network = self.network
        inputs = self.inputs
        lookback = self.inputs.history.max_length

        def predict_step(windows: Windows) -> np.ndarray:
            outputs = network(windows)
            scaled = _scaled_quantiles(windows, outputs)
            return np.column_stack(
                [
                    scaled[:, _MEDIAN_INDEX],
                    _unscale_to_kwh(windows, scaled),
                    outputs[:, len(QUANTILE_LEVELS) :],
                ]
            )

        imputed = impute_covariates(readings, inputs.encoder.temperature_c)
        covariates_df = build_future_covariates(
            imputed, inputs.profiles, horizon_hours
        ).join(inputs.accepted, "site_id")
        future_df = inputs.with_known_channels(covariates_df).select(
            *READING_KEY, *inputs.channels[1:]
        )
        recent_df = inputs.prepare(readings.latest(lookback)).rows.select(
            *READING_KEY, *inputs.channels
        )
        return roll_forward(
            recent_df, future_df, lookback, horizon_hours, predict_step
        ).selectExpr(
            *READING_KEY,
            "step",
            f"slice(outputs, 2, {len(QUANTILE_LEVELS)}) AS quantiles_kwh",
            f"slice(outputs, {len(QUANTILE_LEVELS) + 2}, size(outputs)) AS details",
        )

    def save(self, path: str) -> None:
        """Save the model, along with a ``left_out`` table of the sites it does not serve."""
        inputs = self.inputs
        tables = {
            "scales": inputs.scales,
            "profiles": inputs.profiles,
            "left_out": inputs.left_out,
        }
        weights = {
            name: values.tolist() for name, values in self.network.weights.items()
        }
        values = {
            "history": asdict(inputs.history),
            "period": inputs.period,
            "weights": weights,
        }
        save_artifact(path, inputs.encoder.to_parts() | tables | values)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, network_cls: Callable[[Weights], Network]
    ) -> SequenceModel:
        """Load a saved model. ``network_cls`` is the class of the saved network, such as ``LinearQuantiles``."""
        artifact = load_artifact(spark, path)
        network = network_cls(
            {name: np.array(values) for name, values in artifact["weights"].items()}
        )
        history = HistorySettings(**artifact["history"])
        encoder = FeatureEncoder.from_parts(artifact)
        period = artifact["period"] and TimeRange(
            *map(datetime.fromisoformat, artifact["period"])
        )
        return cls(
            network,
            SequenceInputs(
                history, artifact["scales"], encoder, artifact["profiles"], period
            ),
        )

    def _score(self, sequences_df: DataFrame) -> DataFrame:
        network = self.network
        channels = self.inputs.channels
        lookback = self.inputs.history.max_length

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for targets, block in _iter_target_blocks(batches, channels, lookback):
                windows = block_windows(block)
                quantiles = to_list_column(
                    _unscale_to_kwh(
                        windows, _scaled_quantiles(windows, network(windows))
                    )
                )
                scored = targets.select([*DEMAND_COLUMNS, "scale_kwh"]).append_column(
                    "quantiles_kwh", quantiles
                )
                yield scored.append_column(
                    "encoder_length", pa.array(windows.length, pa.int32())
                )

        extra_columns_ddl = (
            "scale_kwh double, quantiles_kwh array<double>, encoder_length int"
        )
        return sequences_df.mapInArrow(
            score_batches,
            f"{to_ddl(TELEMETRY_SCHEMA, DEMAND_COLUMNS)}, {extra_columns_ddl}",
        )
