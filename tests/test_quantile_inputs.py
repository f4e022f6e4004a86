"""Tests for the quantile model's inputs and memory usage, using synthetic readings."""

import tracemalloc
from unittest.mock import patch

import numpy as np

from wattmend.models import quantile
from wattmend.models.rollout import Windows
from wattmend.models.sequence import _CHANNELS


def test_training_pass_does_not_materialize_all_windows_of_a_block():
    num_samples, lookback = 20_000, 168
    channels = np.random.default_rng(0).uniform(
        0.5, 2, (len(_CHANNELS), num_samples + lookback)
    )
    channels[_CHANNELS.index("clock_hour")] = np.arange(num_samples + lookback)
    block = (
        channels,
        lookback + np.arange(num_samples),
        np.full(num_samples, lookback),
        np.array(lookback),
    )
    tracemalloc.start()
    try:
        quantile._quadratic_loss_bound(
            iter([block]), {"max_deviation": np.array(4.0)}, tariffs=2
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < num_samples * lookback * 4


def test_hour_lags_skip_gaps_use_last_reading_per_hour_and_stay_within_site():
    hours = np.array([10, 11, 11, 13, 14, 15, 3, 4], float)
    windows = Windows(
        {"clock_hour": hours}, np.array([3, 4, 5, 7]), np.array([3, 0, 1, 1]), 3
    )
    lags = quantile._get_hour_lags(
        windows, windows.past(np.arange(8.0)), np.array([1, 2, 3])
    )
    np.testing.assert_array_equal(lags[1], [np.nan, np.nan, 4, 6])
    np.testing.assert_array_equal(lags[2], [2, np.nan, np.nan, np.nan])
    np.testing.assert_array_equal(lags[3], [0, np.nan, np.nan, np.nan])


def test_first_pass_computes_one_curvature_matrix_for_all_quantiles():
    num_samples = 500
    lookback = 48
    weights = {"max_deviation": np.array(4.0)}
    channels = np.random.default_rng(0).uniform(
        0.5, 2, (len(_CHANNELS), num_samples + lookback)
    )
    channels[_CHANNELS.index("clock_hour")] = np.arange(num_samples + lookback)
    block = (
        channels,
        lookback + np.arange(num_samples),
        np.full(num_samples, lookback),
        np.array(lookback),
    )
    with patch.object(
        quantile, "_curvatures", wraps=quantile._curvatures
    ) as curvatures_spy:
        _, curvatures, _ = quantile._quadratic_loss_bound(
            iter([block]), weights, tariffs=2
        )
    [((inputs, *_), residuals)] = quantile._iter_residuals(iter([block]), weights)
    irls_weights = 0.5 / np.hypot(residuals, quantile._INITIAL_SMOOTHING)
    np.testing.assert_allclose(
        curvatures,
        [(inputs.T * w) @ inputs for w in irls_weights],
        rtol=1e-12,
        atol=1e-10,
    )
    assert [len(call.args[1]) for call in curvatures_spy.call_args_list] == [1]


def test_hour_lags_span_short_gaps_but_not_multi_year_gaps():
    hours = np.array([0, 3, 7, 10**7, 10**7 + 1], float)
    windows = Windows({"clock_hour": hours}, np.arange(1, 5), np.arange(1, 5), 4)
    lags = quantile._get_hour_lags(
        windows, windows.past(np.arange(5.0)), np.array([1, 3])
    )
    np.testing.assert_array_equal(lags[1], [np.nan, np.nan, np.nan, 3])
    np.testing.assert_array_equal(lags[3], [0, np.nan, np.nan, np.nan])
