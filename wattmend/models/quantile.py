"""Linear quantile autoregression (Koenker and Bassett 1978), the default model for the expensive tier.

MLlib has no quantile loss, so the model is fitted by iteratively reweighted least squares (Hunter and Lange 2000).
Each iteration is one Spark pass that aggregates small matrices over all samples, for all seven quantile levels at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from wattmend.models.blocks import Arrays, add_up
from wattmend.models.rollout import Windows, known_mean
from wattmend.models.sequence import (
    QUANTILE_LEVELS,
    HistorySettings,
    SequenceInputs,
    SequenceModel,
    Weights,
    block_windows,
    fit_sequence_model,
    target_features,
    get_tariff_codes,
)
from wattmend.models.training_set import TrainingSet
from wattmend.panel import Panel

# Demand lags, counted in readings, used as individual features. Lags beyond the lookback window are dropped.
_READING_LAGS = np.array(
    [
        1,
        2,
        3,
        4,
        22,
        23,
        24,
        25,
        26,
        47,
        48,
        49,
        72,
        73,
        96,
        97,
        120,
        121,
        144,
        145,
        167,
        168,
    ]
)
# The full window is also split into this many segments, whose means are used as features.
_NUM_SEGMENTS = 8
# Demand lags in clock hours. These are also used as features, because gaps shift the reading-based lags.
_HOUR_LAGS = np.array([1, 2, 23, 24, 25, 48, 49, 167, 168])
# The pinball loss is smoothed for residuals below this magnitude, in scaled units.
_SMOOTHING = 1e-3
_INITIAL_SMOOTHING = 0.5
# Over-relaxation factor. Any step below twice the distance to the bound's minimum lowers the loss,
# and larger steps converge faster.
_STEP_SIZE = 1.8
# Histogram bin edges: dense near 0, and wide enough to cover any plausible scaled residual.
_RESIDUAL_EDGES = np.sinh(np.linspace(-12, 12, 2001)) * _SMOOTHING
# Windows are processed in chunks of about this many readings so that they stay in CPU cache.
_WINDOW_CELLS = 2**17


@dataclass(frozen=True)
class QuantileForecaster:
    """Linear quantile autoregression forecaster.

    ``ridge`` is the L2 penalty relative to the summed loss, so it only matters on small datasets.
    Scaled demand is clipped to within ``max_deviation`` of its window mean to limit the effect of spikes.
    """

    iterations: int = 8
    ridge: float = 1.0
    max_deviation: float = 4.0
    history: HistorySettings = HistorySettings()
    name = "quantile"

    def fit(self, readings: Panel) -> SequenceModel:
        return self.fit_shared(TrainingSet(readings))

    def fit_shared(self, training: TrainingSet) -> SequenceModel:
        return fit_sequence_model(training, self.history, self._train)

    def _train(self, inputs: SequenceInputs, readings: Panel) -> LinearQuantiles:
        blocks = inputs.blocks(
            readings, partial(_with_window_stats, max_deviation=self.max_deviation)
        )
        weights = {"max_deviation": np.array(self.max_deviation)}
        for _ in range(self.iterations):
            bound = blocks.total(
                partial(
                    _quadratic_loss_bound,
                    weights=weights,
                    tariffs=inputs.encoder.codes.tariff_count,
                )
            )
            weights = weights | self._descend(weights, *bound)

        # The outer quantiles converge slowly, so calibrate each intercept by adding the quantile of its residuals.
        [counts] = blocks.total(partial(_residual_histogram, weights=weights))
        cdf = counts.cumsum(axis=1)[:, :-1] / counts.sum(axis=1, keepdims=True)
        weights["coefficients"][:, 0] += [
            np.interp(*pair, _RESIDUAL_EDGES) for pair in zip(QUANTILE_LEVELS, cdf)
        ]
        return LinearQuantiles(weights)

    def _descend(
        self,
        weights: Weights,
        neg_gradient: np.ndarray,
        hessian: np.ndarray,
        by_tariff: np.ndarray,
    ) -> Weights:
        """Take one step towards the minimum of :func:`_quadratic_loss_bound`.

        Each sample has a single tariff, so the tariff block of the Hessian is diagonal. Eliminating it first
        (Schur complement) leaves a system whose size does not depend on the number of tariffs.
        """
        shared_coefs = weights.get("coefficients", 0.0)
        tariff_coefs = weights.get("tariffs", 0.0)
        penalty = np.r_[0.0, np.full(neg_gradient.shape[1] - 1, self.ridge)]
        # Several features are collinear, so the system needs slight damping even without a ridge penalty.
        damped_hessian = hessian + np.eye(len(penalty)) * (
            penalty + 1e-6 * hessian + 1e-9
        )
        cross_terms = by_tariff[..., 2:]
        diagonal = by_tariff[..., 1:2] * (1 + 1e-6) + self.ridge + 1e-9
        tariff_neg_gradient = (by_tariff[..., 0] - self.ridge * tariff_coefs)[..., None]

        multipliers = (cross_terms / diagonal).swapaxes(1, 2)
        reduced_rhs = (neg_gradient - penalty * shared_coefs)[
            ..., None
        ] - multipliers @ tariff_neg_gradient
        step = np.linalg.solve(damped_hessian - multipliers @ cross_terms, reduced_rhs)
        tariff_step = (tariff_neg_gradient - cross_terms @ step) / diagonal
        step_size = _STEP_SIZE if "coefficients" in weights else 1.0
        return {
            "coefficients": shared_coefs + step_size * step[..., 0],
            "tariffs": tariff_coefs + step_size * tariff_step[..., 0],
        }


class _Regressors(NamedTuple):
    """Per-sample regression inputs.

    ``inputs`` holds the shared features, intercept first. ``tariff`` is the tariff code, and ``sway`` is the
    volatility scale that multiplies its coefficient. ``window_mean`` is the baseline prediction.
    """

    inputs: np.ndarray
    tariff: np.ndarray
    sway: np.ndarray
    window_mean: np.ndarray

    def quantiles(self, weights: Weights) -> np.ndarray:
        """Return one row of predictions per quantile level, or the window mean if no coefficients are fitted yet."""
        if "coefficients" not in weights:
            return np.tile(self.window_mean, (len(QUANTILE_LEVELS), 1))
        tariff_effect = weights["tariffs"][:, self.tariff] * self.sway
        return (
            self.window_mean + weights["coefficients"] @ self.inputs.T + tariff_effect
        )


@dataclass(frozen=True)
class LinearQuantiles:
    """Fitted model that predicts offsets from the window mean.

    The ``coefficients`` and ``tariffs`` weights each have one row per quantile level.
    """

    weights: Weights

    def __call__(self, windows: Windows) -> np.ndarray:
        max_deviation = float(self.weights["max_deviation"])
        chunks = windows.pieces(_WINDOW_CELLS)
        return np.hstack(
            [
                _build_regressors(chunk, max_deviation).quantiles(self.weights)
                for chunk in chunks
            ]
        ).T


def _get_hour_lags(
    windows: Windows, history: np.ndarray, hours: np.ndarray
) -> dict[int, np.ndarray]:
    """For each lag in ``hours``, return each sample's last ``history`` value that many clock hours back, or NaN."""
    # ``elapsed`` tracks the clock within a window and stays monotonic across site boundaries.
    # Gaps longer than the largest lag are capped, so that a dense lookup table can have one entry per hour.
    max_gap = hours.max() + 1
    hour_deltas = np.fmin(
        np.fmax(np.diff(windows.series["clock_hour"]), 0), max_gap
    ).astype(np.intp)
    elapsed = np.cumsum(np.r_[max_gap, hour_deltas])
    hour_end_indices = np.flatnonzero(np.r_[hour_deltas, 1])
    last_index_by_hour = np.full(elapsed[-1] + 1, -windows.lookback - 1)
    last_index_by_hour[elapsed[hour_end_indices]] = hour_end_indices
    reading_lags = windows.target - last_index_by_hour.take(
        elapsed[windows.target] - hours[:, None]
    )
    values = history.take(
        np.arange(1, len(history) + 1) * windows.lookback - reading_lags, mode="clip"
    )
    return dict(
        zip(hours.tolist(), np.where(reading_lags <= windows.length, values, np.nan))
    )


def _past_demands(windows: Windows) -> np.ndarray:
    return windows.past(
        np.clip(windows.series["scaled_demand"], -1e6, 1e6).astype(np.float32)
    )


def _to_deviations(
    demand: np.ndarray, window_mean: np.ndarray, max_deviation: float
) -> np.ndarray:
    """Center ``demand`` on the window mean and clip it, in place."""
    demand -= window_mean[:, None]
    return np.clip(demand, -max_deviation, max_deviation, out=demand)


def _compute_window_stats(windows: Windows, max_deviation: float) -> np.ndarray:
    """Return a row of window means, then four rows of volatility measures that let the quantile spread adapt."""
    demand = _past_demands(windows)
    window_mean = known_mean(demand)
    deviation = _to_deviations(demand, window_mean, max_deviation)
    diffs = np.diff(deviation)
    daily_diffs = deviation[:, 24:] - deviation[:, :-24]
    volatility = (
        known_mean(np.abs(change))
        for change in (diffs, diffs[:, -3:], daily_diffs, deviation)
    )
    return np.array([window_mean, *volatility])


def _with_window_stats(block: Arrays, max_deviation: float) -> Arrays:
    """Append the output of :func:`_compute_window_stats` to a block, to avoid recomputing it on every pass."""
    chunks = block_windows(block).pieces(_WINDOW_CELLS)
    return *block, np.hstack(
        [_compute_window_stats(chunk, max_deviation) for chunk in chunks]
    )


def _build_regressors(
    windows: Windows, max_deviation: float, window_stats: np.ndarray | None = None
) -> _Regressors:
    """Build the regression inputs for each window, imputing missing demand with the window mean."""
    window_mean, mean_abs_diff, *volatility = (
        _compute_window_stats(windows, max_deviation)
        if window_stats is None
        else window_stats
    )
    lags = _to_deviations(_past_demands(windows), window_mean, max_deviation)
    lags_by_hour = _get_hour_lags(
        windows, lags, _HOUR_LAGS[_HOUR_LAGS <= max(windows.lookback, 25)]
    )
    previous_day_diff = lags_by_hour[24] - lags_by_hour[25]
    clock_lags = np.array([*lags_by_hour.values(), previous_day_diff])
    for values in (lags, clock_lags):
        np.copyto(values, 0, where=np.isnan(values))
    segment_ids = np.arange(windows.lookback) * _NUM_SEGMENTS // windows.lookback
    segment_weights = (segment_ids[:, None] == np.arange(_NUM_SEGMENTS)) * np.float32(
        _NUM_SEGMENTS / windows.lookback
    )

    # Scale calendar, weather and tariff effects by volatility, since they affect volatile sites more than stable ones.
    volatility_scale = 4 * mean_abs_diff.astype(np.float64)
    covariates = target_features(windows).T
    columns = (
        np.ones(len(window_mean)),
        np.clip(window_mean, -max_deviation, max_deviation),
        lags[:, -_READING_LAGS[_READING_LAGS <= windows.lookback]].T,
        (lags @ segment_weights).T,
        clock_lags,
        np.isnan([lags_by_hour[1], lags_by_hour[24]]),
        mean_abs_diff,
        *volatility,
        covariates,
    )
    inputs = np.empty(
        (sum(len(np.atleast_2d(rows)) for rows in columns), len(volatility_scale))
    )
    np.concatenate(np.atleast_2d(*columns), out=inputs)
    inputs[-len(covariates) :] *= volatility_scale
    return _Regressors(
        inputs.T, get_tariff_codes(windows), volatility_scale, window_mean
    )


def _iter_residuals(
    blocks: Iterator[Arrays], weights: Weights
) -> Iterator[tuple[_Regressors, np.ndarray]]:
    """Yield the regressors and residuals for each chunk of samples. Residuals have one row per quantile level."""
    for channels, target, length, lookback, *cached_stats in blocks:
        end = 0
        for windows in block_windows((channels, target, length, lookback)).pieces(
            _WINDOW_CELLS
        ):
            start, end = end, end + len(windows.target)
            window_stats = cached_stats[0][:, start:end] if cached_stats else None
            regressors = _build_regressors(
                windows, float(weights["max_deviation"]), window_stats
            )
            yield regressors, windows.now("scaled_demand") - regressors.quantiles(
                weights
            )


def _curvatures(inputs: np.ndarray, bends: np.ndarray) -> np.ndarray:
    """Return the weighted Gram matrix of ``inputs`` for each row of sample weights in ``bends``."""
    buffer = np.empty_like(inputs)
    sqrt_weights = np.sqrt(bends)
    return np.array(
        [
            rows.T @ rows
            for rows in (
                np.multiply(inputs, w[:, None], out=buffer) for w in sqrt_weights
            )
        ]
    )


def _quadratic_loss_bound(
    blocks: Iterator[Arrays], weights: Weights, tariffs: int
) -> Arrays:
    """Return, per quantile level, the negative gradient and Hessian of a quadratic that majorizes the pinball loss.

    The third array has one row per level and tariff, holding that tariff's negative gradient, its Hessian
    diagonal entry, and its cross terms with each shared feature.
    """
    is_first_iteration = "coefficients" not in weights
    smoothing = _INITIAL_SMOOTHING if is_first_iteration else _SMOOTHING
    totals: Arrays = []
    for (inputs, tariff, volatility_scale, _), residuals in _iter_residuals(
        blocks, weights
    ):
        num_features = inputs.shape[1]
        shapes = (
            (num_features,),
            (num_features, num_features),
            (tariffs + 1, num_features + 2),
        )
        neg_gradient, hessian, by_tariff = totals = totals or [
            np.zeros((len(QUANTILE_LEVELS), *shape)) for shape in shapes
        ]

        irls_weights = 0.5 / np.hypot(residuals, smoothing)
        slopes = residuals * irls_weights + QUANTILE_LEVELS[:, None] - 0.5
        neg_gradient += slopes @ inputs
        # On the first iteration, all levels have the same residuals and therefore the same Hessian.
        hessian += _curvatures(
            inputs, irls_weights[:1] if is_first_iteration else irls_weights
        )
        tariff_order = np.argsort(tariff, kind="stable")
        for rows in np.split(
            tariff_order, 1 + np.flatnonzero(np.diff(tariff[tariff_order]))
        ):
            scale = volatility_scale[rows]
            weighted_scale = irls_weights[:, rows] * volatility_scale[rows]
            by_tariff[:, tariff[rows[0]]] += np.column_stack(
                [
                    slopes[:, rows] @ scale,
                    weighted_scale @ scale,
                    weighted_scale @ inputs[rows],
                ]
            )
    return totals


def _residual_histogram(blocks: Iterator[Arrays], weights: Weights) -> Arrays:
    """Return a histogram of residuals per quantile level, binned by ``_RESIDUAL_EDGES``."""

    def count_per_bin(residuals: np.ndarray) -> Arrays:
        cumulative_counts = [
            np.searchsorted(row, _RESIDUAL_EDGES, side="right")
            for row in np.sort(residuals)
        ]
        return [np.diff(cumulative_counts, prepend=0, append=residuals.shape[1])]

    return add_up(
        count_per_bin(residuals) for _, residuals in _iter_residuals(blocks, weights)
    )
