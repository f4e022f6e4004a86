"""Intermediate training data, computed once and shared by all models fitted on the same readings."""

from collections.abc import Callable
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from wattmend.models.boosting import BinnedTable
from wattmend.operators.features import FEATURES, FeatureEncoder, impute_covariates
from wattmend.operators.future import build_covariate_profiles
from wattmend.panel import Panel
from wattmend.schemas import DEMAND_COLUMNS, READING_KEY
from wattmend.sources.scratch import stage


class TrainingSet:
    """Lazily builds and caches shared training inputs. Thread-safe, so models can be fitted in parallel.

    Only forecasts read the covariate profiles, so they are materialized only if ``store_profiles`` is set.
    """

    def __init__(self, readings: Panel, *, store_profiles: bool = False) -> None:
        self._readings = readings
        self._store_profiles = store_profiles
        self._parts: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}

    def fit(self, estimator: Any) -> Any:
        """Fit a forecaster or explainer on the shared inputs if it has ``fit_shared``, otherwise on the readings."""
        return (
            estimator.fit_shared(self)
            if hasattr(estimator, "fit_shared")
            else estimator.fit(self._readings)
        )

    @property
    def readings(self) -> Panel:
        return self._once("readings", self._readings.stored)

    @property
    def encoder(self) -> FeatureEncoder:
        return self._once("encoder", lambda: FeatureEncoder.fit(self.readings))

    @property
    def profiles(self) -> DataFrame:
        def build_profiles() -> DataFrame:
            profiles_df = build_covariate_profiles(
                impute_covariates(self.readings, self.encoder.temperature_c)
            )
            return (
                stage(profiles_df, "profiles") if self._store_profiles else profiles_df
            )

        return self._once("profiles", build_profiles)

    @property
    def design(self) -> DataFrame:
        """The design matrix of all readings with non-null demand."""

        def build_design() -> DataFrame:
            design_df = self.encoder.design_matrix(self.readings).where(
                "demand_kwh IS NOT NULL"
            )
            return stage(design_df.select(*DEMAND_COLUMNS, *FEATURES), "design")

        return self._once("design", build_design)

    def binned(self, num_bins: int) -> BinnedTable:
        row_count = self.readings.census.rows
        return self._once(
            f"{num_bins} bins",
            lambda: BinnedTable.of(
                self.design, FEATURES, "demand_kwh", READING_KEY, num_bins, row_count
            ),
        )

    def _once(self, key: str, build_fn: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, Lock()):
            if key not in self._parts:
                self._parts[key] = build_fn()
            return self._parts[key]
