"""Recursive forecasting, where each prediction is fed back as the latest demand for the next step.

Window functions cannot express the recursion, and chaining one projection per step would bloat the query plan.
Instead, Spark aggregates each site into one row holding its latest readings and future inputs, and each task
runs a vectorized forecast loop over its sites.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.models.blocks import repartition_sites, to_list_column
from wattmend.operators.anomalies import with_site_median
from wattmend.operators.features import ROLLING_MIN_PERIODS, ROLLING_READINGS
from wattmend.operators.future import validate_horizon, build_future_grid
from wattmend.panel import Panel
from wattmend.schemas import READING_KEY

OneStepModel = Callable[[pd.DataFrame], ArrayLike]


@dataclass(frozen=True)
class Windows:
    """Sliding-window samples over consecutive readings, stored without copying each sample's history.

    ``series`` holds one array per channel. Sample ``i`` is the reading at index ``target[i]``, and its history
    is the preceding ``length[i]`` readings (at most ``lookback``).
    """

    series: dict[str, np.ndarray]
    target: np.ndarray
    length: np.ndarray
    lookback: int

    def now(self, channel: str) -> np.ndarray:
        return self.series[channel][self.target]

    def past(self, values: np.ndarray) -> np.ndarray:
        """Return each sample's lookback window of ``values``, oldest first, left-padded with NaN if too short."""
        return self.past_of(values)(slice(None))

    def past_of(self, values: np.ndarray) -> Callable[[slice], np.ndarray]:
        """Return a function that computes :meth:`past` for a slice of samples, to avoid materializing all windows."""
        padded = np.concatenate(
            [np.full((self.lookback, *values.shape[1:]), np.nan, values.dtype), values]
        )
        window_view = np.moveaxis(
            sliding_window_view(padded, self.lookback, axis=0), -1, 1
        )

        def gather(sample_slice: slice) -> np.ndarray:
            gathered = window_view[self.target[sample_slice]]
            length = self.length[sample_slice]
            short_indices = np.flatnonzero(length < self.lookback)
            sample_idx, step_idx = np.nonzero(
                np.arange(self.lookback, 0, -1) > length[short_indices, None]
            )
            gathered[short_indices[sample_idx], step_idx] = np.nan
            return gathered

        return gather

    def pieces(self, cells_per_chunk: int) -> Iterator[Self]:
        """Split the samples into even chunks of about ``cells_per_chunk`` window cells, or up to twice as many."""
        num_chunks = max(
            len(self.target) * self.lookback // max(cells_per_chunk, self.lookback), 1
        )
        for target, length in zip(
            np.array_split(self.target, num_chunks),
            np.array_split(self.length, num_chunks),
        ):
            first, last = max(target.min() - self.lookback, 0), target.max()
            series = {
                name: values[first : last + 1] for name, values in self.series.items()
            }
            yield replace(self, series=series, target=target - first, length=length)


def known_mean(values: np.ndarray) -> np.ndarray:
    """Return the mean of each row, ignoring NaN, or 0 if the row is all NaN."""
    nan_indices = np.flatnonzero(np.isnan(values))
    filled = values.copy()
    filled.put(nan_indices, 0)
    valid_counts = values.shape[1] - np.bincount(
        nan_indices // values.shape[1], minlength=len(values)
    )
    return filled.sum(axis=1) / np.maximum(valid_counts, 1).astype(values.dtype)


def roll_forward(
    recent_df: DataFrame,
    future_df: DataFrame | None,
    lookback: int,
    horizon_hours: int,
    predict_step: Callable[[Windows], np.ndarray],
) -> DataFrame:
    """Forecast recursively and return the model's ``outputs`` per site and ``step``.

    ``recent_df`` holds each site's latest ``lookback`` readings, and ``future_df`` its next ``horizon_hours``
    hours. All non-key columns become channels. The first output of each step is fed back into the first
    channel of ``recent_df``.
    """
    validate_horizon(horizon_hours)
    recent_cols = [name for name in recent_df.columns if name not in READING_KEY]
    future_cols = (
        []
        if future_df is None
        else [name for name in future_df.columns if name not in READING_KEY]
    )
    sites_df = recent_df.groupBy("site_id").agg(
        F.max("timestamp").alias("last_ts"),
        _collect_sorted_by_time(recent_cols, "recent"),
    )
    if future_df is not None:
        sites_df = sites_df.join(
            future_df.groupBy("site_id").agg(
                _collect_sorted_by_time(future_cols, "future")
            ),
            "site_id",
        )
    width = lookback + horizon_hours

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            site_offsets = np.arange(len(batch)) * width
            series = {
                name: np.full(len(batch) * width, np.nan)
                for name in (*recent_cols, *future_cols)
            }
            length = _copy_runs_to_series(
                batch["recent"], series, site_offsets + lookback
            )
            if future_cols:
                _copy_runs_to_series(batch["future"], series, site_offsets + width)
            outputs = []
            for step_idx in range(horizon_hours):
                windows = Windows(
                    series,
                    site_offsets + lookback + step_idx,
                    np.minimum(length + step_idx, lookback),
                    lookback,
                )
                outputs.append(predict_step(windows))
                series[recent_cols[0]][windows.target] = outputs[-1][:, 0]
            yield batch.select(["site_id", "last_ts"]).append_column(
                "steps", to_list_column(np.stack(outputs, axis=1))
            )

    forecast_df = repartition_sites(sites_df).mapInArrow(
        forecast_batches,
        "site_id string, last_ts timestamp_ntz, steps array<array<double>>",
    )
    return build_future_grid(forecast_df, horizon_hours).selectExpr(
        *READING_KEY, "step", "steps[step - 1] AS outputs"
    )


def _collect_sorted_by_time(channels: Sequence[str], alias: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("timestamp", *channels))).alias(alias)


def _copy_runs_to_series(
    runs: pa.ListArray, series: dict[str, np.ndarray], end_offsets: np.ndarray
) -> np.ndarray:
    """Copy each site's readings into ``series``, ending at ``end_offsets`` (exclusive), and return the run lengths."""
    lengths = runs.value_lengths().to_numpy()
    readings = runs.flatten()
    indices = np.repeat(end_offsets - lengths.cumsum(), lengths) + np.arange(
        len(readings)
    )
    for field in list(readings.type)[1:]:
        series[field.name][indices] = readings.field(field.name).to_numpy(
            zero_copy_only=False
        )
    return lengths


def _lag_features(windows: Windows) -> dict[str, np.ndarray]:
    """Compute the design matrix's lag features for the next reading, with missing values imputed."""
    demand = windows.past(windows.series["demand_kwh"])
    site_median = np.nan_to_num(windows.series["site_median_kwh"][windows.target - 1])
    lag_1 = np.where(np.isnan(demand[:, -1]), site_median, demand[:, -1])
    lag_24 = np.where(np.isnan(demand[:, 0]), lag_1, demand[:, 0])
    count = (~np.isnan(demand)).sum(axis=1)
    mean = known_mean(demand)
    variance = np.nansum((demand - mean[:, None]) ** 2, axis=1) / np.maximum(
        count - 1, 1
    )
    return {
        "lag_1": lag_1,
        "lag_24": lag_24,
        "rolling_mean_24": np.where(count >= ROLLING_MIN_PERIODS, mean, lag_24),
        "rolling_std_24": np.where(
            count >= ROLLING_MIN_PERIODS, np.sqrt(variance), 0.0
        ),
    }


def roll_lag_model(
    readings: Panel,
    model: OneStepModel,
    horizon_hours: int,
    future_df: DataFrame | None = None,
) -> DataFrame:
    """Forecast recursively with a one-step ``model``, clamping each ``prediction_kwh`` to at least 0.

    The model receives a pandas DataFrame with one row per site and returns one prediction per row. Its inputs
    are the four lag features and the numeric columns of ``future_df``, which must have a row for every site
    and forecast hour.
    """
    covariate_cols = (
        []
        if future_df is None
        else [name for name in future_df.columns if name not in READING_KEY]
    )

    def predict_step(windows: Windows) -> np.ndarray:
        features = pd.DataFrame(
            {name: windows.now(name) for name in covariate_cols}
            | _lag_features(windows)
        )
        return np.maximum(np.asarray(model(features), np.float64), 0.0)[:, None]

    latest_df = with_site_median(readings).latest(ROLLING_READINGS).rows
    recent_df = latest_df.select(*READING_KEY, "demand_kwh", "site_median_kwh")
    forecast_df = roll_forward(
        recent_df, future_df, ROLLING_READINGS, horizon_hours, predict_step
    )
    return forecast_df.selectExpr(*READING_KEY, "step", "outputs[0] AS prediction_kwh")
