"""Tests that compare the distributed tree learner and its Shapley values with brute-force references and MLlib."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from wattmend.errors import InsufficientHistoryError
from wattmend.models import boosting
from wattmend.models.blocks import add_up, sum_over_partitions, to_matrix
from wattmend.models.boosted import BoostedForecaster
from wattmend.models.boosting import BinnedTable, BoostingSettings, fit_forest
from wattmend.models.forest import BinnedRows, to_bins
from wattmend.models.training_set import TrainingSet
from wattmend.operators import features
from wattmend.operators.holdout import split_by_time
from wattmend.queries import inputs

FEATURE_NAMES = ["a", "b", "c", "constant"]
ROWS = 3_000
_RNG = np.random.default_rng(0)
FEATURES = np.vstack([_RNG.integers(-10, 20, (3, ROWS)), np.ones(ROWS)])
LABEL = (
    FEATURES[0] * np.sign(FEATURES[1]) + np.abs(FEATURES[2]) + _RNG.normal(size=ROWS)
)
NO_SAMPLING_SETTINGS = BoostingSettings(
    trees=12, depth=3, seed=1, learning_rate=0.3, row_sampling=1, feature_sampling=1
)


@pytest.fixture(scope="module")
def table(spark):
    columns = dict(zip(FEATURE_NAMES, FEATURES)) | {
        "label": LABEL,
        "key": np.arange(ROWS),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def _fit(table, settings):
    return fit_forest(
        BinnedTable.of(table, FEATURE_NAMES, "label", ["key"], settings.bins, ROWS),
        settings,
    )


@pytest.fixture(scope="module")
def forest(table):
    return _fit(table, replace(NO_SAMPLING_SETTINGS, trees_in_flight=12))


def _fit_reference_tree(row_mask, residual, depth):
    """Fit a tree by exhaustive threshold search and return its predictions for the rows in ``row_mask``."""

    def score(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    left_masks = [
        row_mask & (values <= threshold)
        for values in FEATURES
        for threshold in np.unique(values[row_mask])[:-1]
    ]
    left = (
        max(
            left_masks,
            key=lambda mask: score(mask) + score(row_mask & ~mask),
            default=None,
        )
        if depth
        else None
    )
    if left is None or score(left) + score(row_mask & ~left) <= score(row_mask):
        return row_mask * residual[row_mask].sum() / (row_mask.sum() + 1)
    return _fit_reference_tree(left, residual, depth - 1) + _fit_reference_tree(
        row_mask & ~left, residual, depth - 1
    )


def test_sequential_training_matches_reference_boosting(table):
    expected = np.full(ROWS, LABEL.mean())
    for _ in range(2):
        expected += 0.3 * _fit_reference_tree(
            np.ones(ROWS, bool), LABEL - expected, depth=3
        )
    np.testing.assert_allclose(
        _fit(table, replace(NO_SAMPLING_SETTINGS, trees=2, trees_in_flight=1)).predict(
            FEATURES
        ),
        expected,
    )


def test_concurrent_training_fits_leaves_to_residuals_of_all_earlier_trees(table):
    forest = _fit(table, replace(NO_SAMPLING_SETTINGS, trees=150, trees_in_flight=200))
    rows = BinnedRows(to_bins(FEATURES, forest.edges))
    residual = LABEL - LABEL.mean()
    for tree, values in enumerate(forest.value):
        leaf = forest.nodes(rows, tree, forest.depth)
        counts = np.bincount(leaf, minlength=8)
        np.testing.assert_array_equal(forest.cover[tree], counts)
        np.testing.assert_allclose(
            values, 0.3 * np.bincount(leaf, residual, 8) / (counts + 1), atol=1e-9
        )
        residual = residual - values[leaf]


def test_forest_is_independent_of_partitioning(table):
    settings = BoostingSettings(
        trees=20, depth=7, seed=3, row_sampling=0.5, feature_sampling=0.75
    )
    first, second = (
        _fit(table.repartition(num_partitions), settings).predict(FEATURES)
        for num_partitions in (1, 5)
    )
    np.testing.assert_allclose(first, second)


def test_holdout_error_is_comparable_to_mllib(table):
    holdout_mask = np.arange(ROWS) >= 2_500
    train_df = table.where("key < 2500")
    # MLlib fits its trees to twice the residual, so its step size of 0.1 is a learning rate of 0.2.
    forest = _fit(
        train_df, replace(NO_SAMPLING_SETTINGS, trees=40, depth=4, learning_rate=0.2)
    )
    assemble = VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features").transform
    mllib_model = GBTRegressor(maxIter=40, maxDepth=4, stepSize=0.1, maxBins=64).fit(
        assemble(train_df).coalesce(1)
    )
    mllib_error = mllib_model.transform(
        assemble(table.where("key >= 2500"))
    ).selectExpr("avg(abs(prediction - label))")
    assert (
        np.abs(forest.predict(FEATURES) - LABEL)[holdout_mask].mean()
        < 1.1 * mllib_error.first()[0]
    )


class _InMemoryBlocks:
    """In-memory fake of ``BlockTable`` that avoids a Spark job for each of sequential boosting's 1,750 passes."""

    def __init__(self, block):
        self.block = block

    def rewrite(self, transform):
        return _InMemoryBlocks(transform(self.block))

    def total(self, aggregate):
        return aggregate(iter([self.block]))


def test_default_concurrency_error_is_within_two_percent_of_sequential(
    spark, medium_tables, monkeypatch
):
    split = split_by_time(inputs.materialize_readings(spark, medium_tables))
    training = TrainingSet(split.train)
    default_settings = BoostedForecaster().settings
    binned = training.binned(default_settings.bins)
    train_rows = (
        training.design.selectExpr("*", "xxhash64(site_id, timestamp) AS hash")
        .toArrow()
        .sort_by("hash")
    )
    datasets = [
        (to_matrix(rows, features.FEATURES), rows["demand_kwh"].to_numpy())
        for rows in (
            train_rows,
            training.encoder.target_rows(split.readings, split.is_held_out).toArrow(),
        )
    ]
    block = (
        to_bins(datasets[0][0], binned.edges),
        datasets[0][1] - binned.mean,
        train_rows["hash"].to_numpy().astype(np.uint32),
    )
    monkeypatch.setattr(boosting, "_TREES_PER_REWRITE", 1)

    def compute_mae(settings):
        forest = fit_forest(replace(binned, blocks=_InMemoryBlocks(block)), settings)
        return np.array(
            [
                np.nanmean(np.abs(forest.predict(values) - demand))
                for values, demand in datasets
            ]
        )

    np.testing.assert_array_less(
        compute_mae(default_settings),
        1.02 * compute_mae(replace(default_settings, trees_in_flight=1)),
    )


@pytest.mark.parametrize("bins", [4, 256])
def test_bin_count_is_configurable(table, bins):
    settings = replace(NO_SAMPLING_SETTINGS, trees=1, depth=8, bins=bins)
    train_df = table.where("key < 10 * 256").selectExpr(
        "key", "key % 256 AS value", "double(key % 256 = 201) AS label"
    )
    forest = fit_forest(
        BinnedTable.of(train_df, ["value"], "label", ["key"], bins, ROWS), settings
    )
    predictions = forest.predict(np.arange(256.0)[None])
    assert (predictions == predictions.max()).sum() == 256 / bins


def test_empty_training_data_raises(table):
    with pytest.raises(InsufficientHistoryError):
        _fit(table.limit(0), NO_SAMPLING_SETTINGS)


def _expected_output_given_features(forest, bins, coalition):
    def evaluate_subtree(tree, level, node):
        if level == forest.depth:
            return forest.value[tree, node]
        split = 2**level - 1 + node
        feature = forest.feature[tree, split]
        if feature in coalition:
            return evaluate_subtree(
                tree, level + 1, 2 * node + int(bins[feature] > forest.cut[tree, split])
            )
        covers = forest.cover[tree].reshape(2**level, 2, -1)[node].sum(axis=1)
        weights = covers / covers.sum()
        return sum(
            weight * evaluate_subtree(tree, level + 1, 2 * node + side)
            for side, weight in enumerate(weights)
            if weight
        )

    return forest.offset + sum(
        evaluate_subtree(tree, 0, 0) for tree in range(len(forest.value))
    )


def test_shapley_values_match_sum_over_all_coalitions(forest):
    sample = FEATURES[:, :5]
    num_features = len(FEATURE_NAMES)
    expected = np.zeros(sample.shape)
    for row, bins in enumerate(to_bins(sample, forest.edges).T):
        for feature in range(num_features):
            other_features = set(range(num_features)) - {feature}
            for coalition in (
                set(subset)
                for size in range(num_features)
                for subset in combinations(other_features, size)
            ):
                contribution = _expected_output_given_features(
                    forest, bins, coalition | {feature}
                ) - _expected_output_given_features(forest, bins, coalition)
                expected[feature, row] += contribution / (
                    num_features * math.comb(num_features - 1, len(coalition))
                )
    actual = forest.shapley_values(sample)
    np.testing.assert_allclose(actual, expected, atol=1e-10)
    np.testing.assert_allclose(
        forest.expected_output + actual.sum(axis=0), forest.predict(sample)
    )
    assert not actual[FEATURE_NAMES.index("constant")].any()


def test_tree_aggregation_sums_many_partitions(spark):
    def sum_ids(batches):
        return add_up([batch["id"].to_numpy().sum()] for batch in batches)

    assert sum_over_partitions(spark.range(50, numPartitions=70), sum_ids) == [
        sum(range(50))
    ]
