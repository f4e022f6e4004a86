"""Test the memory usage of Shapley value computation, using a synthetic tree and rows."""

import tracemalloc

import numpy as np

from wattmend.models.forest import Forest


def test_shapley_values_are_looked_up_without_allocating_per_row_factors():
    rng, depth = np.random.default_rng(0), 5
    forest = Forest.empty([np.array([0.5])] * depth, 0.0, 1, depth)
    forest.feature[:], forest.cut[:] = (
        np.repeat(np.arange(depth), 2 ** np.arange(depth)),
        0,
    )
    forest.value[:], forest.cover[:] = rng.normal(size=2**depth), rng.integers(
        1, 50, 2**depth
    )
    features = rng.random((depth, 100_000))
    tracemalloc.start()
    try:
        shap_values = forest.shapley_values(features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        forest.expected_output + shap_values.sum(axis=0),
        forest.predict(features),
        atol=1e-12,
    )
    assert peak_bytes < 3 * shap_values.nbytes
