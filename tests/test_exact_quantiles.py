from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.sessions import create_session
from wattmend.scaling import quantiles
from wattmend.scaling.quantiles import exact_quantile, exact_quantiles

_RNG = np.random.default_rng(0)
VALUES_BY_GROUP = {
    "normal": _RNG.normal(size=20_001),
    "heavy tails": _RNG.standard_cauchy(size=9_000) ** 3,
    "nearly equal": 1 + 1e-12 * _RNG.random(5_000),
    "mostly ties": np.r_[np.zeros(6_000), _RNG.normal(size=500)],
    "two clusters": np.r_[np.full(2_000, -5.0), np.full(2_000, 7.0)],
    "ties then spread": np.r_[np.zeros(3_000), 1 + _RNG.random(3_000)],
    "sorted": np.arange(4_000.0),
    "with nulls": np.r_[np.full(3_000, np.nan), 1.0, 4.0],
    "single": np.array([3.5]),
    **{
        f"size {size}": _RNG.normal(size=size)
        for size in (2, 3, 10, 511, 512, 513, 1_025)
    },
}


@pytest.fixture(scope="module")
def values(spark):
    names = [name for name, group in VALUES_BY_GROUP.items() for _ in group] + [
        "only nulls"
    ]
    numbers = pa.array(np.r_[*VALUES_BY_GROUP.values(), np.nan], from_pandas=True)
    return (
        create_session(spark, "crowded")
        .createDataFrame(pa.table({"name": names, "value": numbers}))
        .repartition(7)
    )


@pytest.mark.parametrize("level", [0.0, 0.5, 0.9, 1.0])
@pytest.mark.parametrize("size_bound", [25_000, 10**8])
def test_range_narrowing_keeps_quantiles_exact(values, level, size_bound):
    actual = dict(
        exact_quantiles(
            values,
            ["name"],
            level,
            groups=len(VALUES_BY_GROUP) + 1,
            group_rows=size_bound,
        ).collect()
    )
    assert actual.pop("only nulls") is None
    assert actual == pytest.approx(
        {name: np.nanquantile(group, level) for name, group in VALUES_BY_GROUP.items()},
        rel=1e-14,
    )


def test_quantile_of_empty_dataframe_is_none(values):
    assert exact_quantile(values.limit(0), "value", 0.5) is None


def test_low_cardinality_groups_skip_quantile_sketch(values):
    names = ["two clusters", "with nulls", "size 10"]
    with patch.object(quantiles, "_narrow", wraps=quantiles._narrow) as narrow_spy:
        medians_df = exact_quantiles(
            values.where(values["name"].isin(names)),
            ["name"],
            0.5,
            groups=3,
            group_rows=4_000,
        )
    assert dict(medians_df.collect()) == pytest.approx(
        {name: np.nanmedian(VALUES_BY_GROUP[name]) for name in names}, rel=1e-14
    )
    assert not narrow_spy.called
