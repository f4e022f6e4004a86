"""Tests for the precomputed window statistics stored with training blocks, using synthetic readings."""

from unittest.mock import patch

import numpy as np

from wattmend.models import quantile
from wattmend.models.sequence import _CHANNELS


def test_precomputed_window_stats_give_same_loss_bound_without_recomputing_means():
    num_samples = 3_000
    lookback = 168
    weights = {"max_deviation": np.array(0.5)}
    channels = np.random.default_rng(0).uniform(
        0.5, 2, (len(_CHANNELS), num_samples + 24)
    )
    channels[0, ::17] = np.nan
    channels[_CHANNELS.index("clock_hour")] = np.arange(num_samples + 24) * 5 // 4
    target_indices = 24 + np.arange(num_samples)
    block = (
        channels,
        target_indices,
        np.minimum(target_indices, lookback),
        np.array(lookback),
    )
    expected = quantile._quadratic_loss_bound(iter([block]), weights, 2)
    block_with_stats = quantile._with_window_stats(block, 0.5)
    with patch.object(quantile, "known_mean", wraps=quantile.known_mean) as mean_spy:
        np.testing.assert_equal(
            quantile._quadratic_loss_bound(iter([block_with_stats]), weights, 2),
            expected,
        )
    assert not mean_spy.called
