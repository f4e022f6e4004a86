import pytest

from tests.builders import (
    at,
    collect_by_site,
    collect_column,
    hourly,
    make_panel,
    make_reading,
)
from wattmend.errors import InvalidInput
from wattmend.operators.features import (
    FeatureEncoder,
    fleet_median_temperature,
    impute_covariates,
)
from wattmend.operators.future import (
    build_covariate_profiles,
    build_future_covariates,
    build_future_grid,
    get_last_timestamps,
)
from wattmend.operators.holdout import split_by_time
from wattmend.operators.sequences import build_encoder_steps, expand_samples


def test_split_cutoff_uses_latest_timestamp_across_sites(spark):
    split = split_by_time(
        make_panel(spark, hourly("a", range(96)) + hourly("stopped", range(10)))
    )
    assert (split.cutoff, split.train.rows.count(), split.test.rows.count()) == (
        at(71),
        82,
        24,
    )


@pytest.mark.parametrize(("hours", "holdout_hours"), [(0, 24), (10, 0), (10, 10)])
def test_split_raises_on_empty_train_or_test_set(spark, hours, holdout_hours):
    with pytest.raises(InvalidInput):
        split_by_time(make_panel(spark, hourly("a", range(hours))), holdout_hours)


def test_rolling_features_start_at_seventh_reading(spark):
    readings = make_panel(spark, hourly("a", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 70.0]))
    feature_rows = (
        FeatureEncoder.fit(readings)
        .design_matrix(readings)
        .orderBy("timestamp")
        .collect()
    )
    assert [row.lag_1 for row in feature_rows] == [4.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    assert [row.rolling_mean_24 for row in feature_rows[5:]] == [5.0, 3.5]
    assert [row.rolling_std_24 for row in feature_rows[5:]] == [
        0.0,
        pytest.approx(3.5**0.5),
    ]


def test_median_temperature_defaults_to_20_when_all_null(spark):
    assert (
        fleet_median_temperature(
            make_panel(spark, hourly("a", range(3), temperature_c=None))
        )
        == 20.0
    )


def test_future_covariates_fall_back_for_sites_without_a_profile(spark):
    profiled_rows = [
        make_reading("a", 0, 1.0, tariff_code="Z"),
        make_reading("a", 1, 1.0, tariff_code="B"),
    ]
    readings = make_panel(
        spark, [*profiled_rows, make_reading("new", 5, 1.0, temperature_c=-3.0)]
    )
    future_df = build_future_covariates(
        readings, build_covariate_profiles(make_panel(spark, profiled_rows)), 1
    )
    assert collect_by_site(future_df, "tariff_code") == {"a": "B", "new": "unknown"}
    assert collect_by_site(future_df, "temperature_c") == {"a": 15.0, "new": -3.0}
    assert collect_column(future_df, "timestamp") == [at(2), at(6)]


@pytest.mark.parametrize("horizon_hours", [0, 169])
def test_future_grid_rejects_out_of_range_horizon(spark, horizon_hours):
    with pytest.raises(ValueError, match="horizon"):
        build_future_grid(
            get_last_timestamps(make_panel(spark, hourly("a", [1.0]))), horizon_hours
        )


def test_sample_contains_all_window_steps_in_order(spark):
    demands = [None if hour == 30 else float(hour) for hour in range(60)]
    steps = build_encoder_steps(
        impute_covariates(
            make_panel(spark, hourly("a", demands, battery_soc=None)), 20.0
        )
    )
    last_sample = expand_samples(steps.stored()).orderBy("timestamp").collect()[-1]
    assert (last_sample.target_kwh, last_sample.time_idx, last_sample.tariff_code) == (
        59.0,
        59,
        "A",
    )
    assert [step.demand_kwh for step in last_sample.steps] == demands[11:59]
    assert [
        (step.time_idx, step.hour, step.battery_soc) for step in last_sample.steps
    ] == [(hour, hour % 24, 0.5) for hour in range(11, 59)]
