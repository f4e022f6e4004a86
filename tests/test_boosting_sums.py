"""Tests for the histograms used to choose tree splits, using synthetic bins."""

from unittest.mock import patch

import numpy as np
import pytest

from wattmend.models import boosting
from wattmend.models.forest import Forest

BIN_COUNTS = [64, 11, 24, 7, 2, 1, 2, 64, 52, 256, 64, 64, 64, 64]


@pytest.mark.parametrize("nodes", [1, 8, 128])
def test_bundled_histograms_match_per_feature_histograms(nodes):
    rng, num_rows = np.random.default_rng(0), 20_000
    bins = np.array([rng.integers(0, size, num_rows) for size in BIN_COUNTS], np.uint8)
    weight = rng.integers(-(2**40), 2**40, num_rows)
    node = rng.integers(0, nodes + 1, num_rows).astype(np.uint8)
    expected = np.zeros((len(BIN_COUNTS), nodes + 1, max(BIN_COUNTS)), np.int64)
    for sums, values in zip(expected, bins):
        np.add.at(sums, (node, values), weight)
    np.testing.assert_array_equal(
        boosting._HistogramBuilder(bins, BIN_COUNTS).of(weight, node, nodes),
        expected[:, :nodes],
    )


def test_feature_bundling_halves_row_scans():
    assert (
        len(boosting._bundle_features(BIN_COUNTS, boosting._MAX_BUNDLE_CELLS))
        <= len(BIN_COUNTS) / 2
    )


def test_batch_size_does_not_overflow_count_bits():
    blocks = [
        (np.zeros((2, num_rows)), np.arange(num_rows), np.arange(num_rows))
        for num_rows in (10, 300_000, 0, 5)
    ]
    batch_sizes = [
        sum(len(block[1]) for block in batch)
        for batch in boosting._batch_blocks(iter(blocks))
    ]
    assert sum(batch_sizes) == 300_015 and max(batch_sizes) < 2**boosting._COUNT_BITS


def test_histograms_are_built_only_for_candidate_features():
    rng = np.random.default_rng(0)
    features = [0, 2, 3, 7]
    bins = np.array([rng.integers(0, size, 5_000) for size in BIN_COUNTS], np.uint8)
    weight = rng.integers(-100, 100, 5_000)
    actual = boosting._HistogramBuilder(bins, BIN_COUNTS).of(
        weight, np.zeros(5_000, np.uint8), 1, features
    )
    np.testing.assert_array_equal(
        actual[:, 0],
        [np.bincount(bins[feature], weight, max(BIN_COUNTS)) for feature in features],
    )
    assert (
        len(boosting._bundle_features(BIN_COUNTS, boosting._MAX_BUNDLE_CELLS, features))
        == 2
    )


@pytest.mark.parametrize("largest", [2**10, 2**34])
def test_quantized_sums_and_counts_are_exact_regardless_of_residual_magnitude(largest):
    rng = np.random.default_rng(0)
    num_rows = 50_000
    settings = boosting.BoostingSettings(trees=1, depth=1, seed=1)
    bins = rng.integers(0, 2, (1, num_rows), np.uint8)
    residuals = rng.integers(-largest, largest // 4, num_rows)
    row_hash = rng.integers(0, 2**32, num_rows, np.uint32)
    boosting_pass = boosting._BoostingPass(
        Forest.empty([np.array([0.5])], 0.0, 1, 1), settings, 1.0, range(0), {0: 0}
    )
    *_, histogram = boosting_pass.measure(
        iter([(bins, residuals.astype(float), row_hash)])
    )
    residuals_by_bin = [
        residuals[settings.sampled_rows(0, row_hash) & (bins[0] == bin_id)]
        for bin_id in (0, 1)
    ]
    np.testing.assert_array_equal(
        histogram[:, 0],
        [
            [values.sum() for values in residuals_by_bin],
            [len(values) for values in residuals_by_bin],
        ],
    )


@pytest.mark.parametrize("ticks", [-(2**23), 2**23])
def test_large_batch_with_large_residuals_packs_sums_and_counts_in_one_histogram(ticks):
    num_rows = 500_000
    settings = boosting.BoostingSettings(trees=1, depth=1, seed=1, row_sampling=1)
    block = (
        np.ones((1, num_rows), np.uint8),
        np.full(num_rows, float(ticks)),
        np.zeros(num_rows, np.uint32),
    )
    boosting_pass = boosting._BoostingPass(
        Forest.empty([np.array([0.5])], 0.0, 1, 1), settings, 1.0, range(0), {0: 0}
    )
    with patch.object(
        boosting._HistogramBuilder,
        "of",
        autospec=True,
        side_effect=boosting._HistogramBuilder.of,
    ) as build_spy:
        *_, histogram = boosting_pass.measure(iter([block]))
    np.testing.assert_array_equal(
        histogram[:, 0], [[0, num_rows * ticks], [0, num_rows]]
    )
    assert build_spy.call_count == 1


@pytest.mark.parametrize(("trees", "tables_needed"), [(4, 1), (6, 2)])
def test_new_trees_share_row_scan_but_use_separate_samples(trees, tables_needed):
    rng = np.random.default_rng(0)
    num_rows = 40_000
    settings = boosting.BoostingSettings(trees, depth=2, seed=1)
    bins = np.array([rng.integers(0, size, num_rows) for size in BIN_COUNTS], np.uint8)
    residuals = rng.integers(-999, 999, num_rows) / 4
    row_hash = rng.integers(0, 2**32, num_rows, np.uint32)
    forest = Forest.empty([np.arange(1.0, size) for size in BIN_COUNTS], 0.0, trees, 2)
    boosting_pass = boosting._BoostingPass(
        forest, settings, 1.0, range(0), dict.fromkeys(range(trees), 0)
    )
    with patch.object(
        boosting._HistogramBuilder,
        "of",
        autospec=True,
        side_effect=boosting._HistogramBuilder.of,
    ) as build_spy:
        _, _, *histograms = boosting_pass.measure(iter([(bins, residuals, row_hash)]))
    for (tree, features), histogram in zip(
        boosting_pass.growing.items(), histograms, strict=True
    ):
        sample_mask = settings.sampled_rows(tree, row_hash)
        for actual, weight in zip(
            histogram, (np.rint(residuals[sample_mask]), None), strict=True
        ):
            np.testing.assert_array_equal(
                actual,
                [
                    np.bincount(bins[feature, sample_mask], weight, max(BIN_COUNTS))
                    for feature in features
                ],
            )
    assert build_spy.call_count == tables_needed
