"""Tests for tree traversal, using synthetic trees and rows."""

from unittest.mock import patch

import numpy as np
import pytest

from wattmend.models.forest import BinnedRows, Forest

BIN_COUNTS = [1, 2, 3, 11, 64, 200, 256]


@pytest.mark.parametrize("depth", [1, 5, 8])
def test_forest_prediction_is_sum_of_leaf_values(depth):
    rng = np.random.default_rng(0)
    num_rows = 1_003
    num_trees = 7
    bins = np.array(
        [rng.integers(0, num_bins, num_rows) for num_bins in BIN_COUNTS], np.uint8
    )
    forest = Forest.empty(
        [np.arange(1.0, num_bins) for num_bins in BIN_COUNTS], 0.0, num_trees, depth
    )
    forest.feature[:] = rng.integers(0, len(BIN_COUNTS), forest.feature.shape)
    forest.cut[:] = rng.integers(0, np.array(BIN_COUNTS)[forest.feature])
    forest.value[:] = rng.integers(-1_000, 1_000, forest.value.shape)
    expected = np.zeros(num_rows)
    for split_features, thresholds, leaf_values in zip(
        forest.feature, forest.cut, forest.value
    ):
        nodes = np.zeros(num_rows, int)
        for _ in range(depth):
            nodes = (
                2 * nodes
                + 1
                + (bins[split_features[nodes], np.arange(num_rows)] > thresholds[nodes])
            )
        expected += leaf_values[nodes - len(thresholds)]
    np.testing.assert_array_equal(forest.predict(bins), expected)


def test_feature_is_packed_once_per_bit_plane():
    with patch("numpy.packbits", wraps=np.packbits) as packbits_spy:
        BinnedRows(np.arange(64, dtype=np.uint8)[None])
    assert packbits_spy.call_count == 6


@pytest.mark.parametrize("rows", [128_000, 128_003])
def test_large_batch_traversal_matches_chunked_traversal(rows):
    rng = np.random.default_rng(0)
    bins = np.array(
        [rng.integers(0, num_bins, rows) for num_bins in BIN_COUNTS], np.uint8
    )
    split_features = rng.integers(0, len(BIN_COUNTS), 255)
    thresholds = rng.integers(0, np.array(BIN_COUNTS)[split_features])
    expected = [
        BinnedRows(chunk).descend(split_features, thresholds, 8)
        for chunk in np.array_split(bins, 9, axis=1)
    ]
    full_batch = BinnedRows(bins.copy())
    np.testing.assert_array_equal(
        full_batch.descend(split_features, thresholds, 8), np.concatenate(expected)
    )
    np.testing.assert_array_equal(full_batch.bins, bins)
