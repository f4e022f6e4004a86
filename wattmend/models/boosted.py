"""The lower-cost tier: a single gradient-boosted tree model of demand, shared by all sites."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.models.bands import (
    compute_error_margin,
    margin_band,
    compute_residual_margin,
)
from wattmend.models.blocks import to_matrix
from wattmend.models.boosting import BoostingSettings, fit_forest, fit_with_residuals
from wattmend.models.forest import Forest
from wattmend.models.rollout import roll_lag_model
from wattmend.models.training_set import TrainingSet
from wattmend.operators.features import (
    FEATURES,
    KNOWN_FEATURES,
    UNSEEN_CODE,
    FeatureEncoder,
    impute_covariates,
)
from wattmend.operators.future import build_future_covariates
from wattmend.panel import Panel
from wattmend.schemas import DEMAND_COLUMNS, READING_KEY
from wattmend.sources.artifacts import load_artifact, save_artifact
from wattmend.sources.scratch import scratch_scope, stage


def train_trees(training_set: TrainingSet, settings: BoostingSettings) -> Forest:
    """Fit a forest on all readings with non-null demand."""
    binned_table = training_set.binned(settings.bins)
    with scratch_scope(training_set.readings.spark):
        return fit_forest(binned_table, settings)


def apply_forest(
    forest: Forest, design: DataFrame, keep: Sequence[str] = DEMAND_COLUMNS
) -> DataFrame:
    """Score a design matrix, returning the ``keep`` columns and the unclipped prediction ``fitted_kwh``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = pa.array(forest.predict(to_matrix(batch, FEATURES)))
            yield batch.select(keep).append_column("fitted_kwh", predictions)

    schema = design.selectExpr(*keep, "double(NULL) AS fitted_kwh").schema
    return design.select(*keep, *FEATURES).mapInArrow(score_batches, schema)


@dataclass(frozen=True)
class BoostedForecaster:
    settings: BoostingSettings = BoostingSettings(trees=250, depth=6, seed=7)
    name = "boosted"

    def fit(self, readings: Panel) -> BoostedModel:
        return self.fit_shared(TrainingSet(readings))

    def fit_shared(self, training_set: TrainingSet) -> BoostedModel:
        """Fit on a shared training set. The margin needs only residuals, which come from the binned training data."""
        binned_table = training_set.binned(self.settings.bins)
        with scratch_scope(training_set.readings.spark):
            forest, residuals_df = fit_with_residuals(binned_table, self.settings)
            margin_kwh = compute_residual_margin(stage(residuals_df, "residuals"))
        return BoostedModel(
            forest, training_set.encoder, training_set.profiles, margin_kwh
        )

    def fit_and_score(
        self, training_set: TrainingSet
    ) -> tuple[BoostedModel, DataFrame]:
        """Return the fitted model and the in-sample ``fitted_kwh`` values used to compute its margin."""
        forest = train_trees(training_set, self.settings)
        fitted_df = stage(apply_forest(forest, training_set.design), "fitted")
        return (
            BoostedModel(
                forest,
                training_set.encoder,
                training_set.profiles,
                compute_error_margin(fitted_df),
            ),
            fitted_df,
        )


@dataclass(frozen=True)
class BoostedModel:
    """A fitted forest and the state needed for inference. Prediction intervals use the same margin for all sites."""

    forest: Forest
    encoder: FeatureEncoder
    profiles: DataFrame
    margin_kwh: float

    def predict(self, readings: Panel, horizon_hours: int) -> DataFrame:
        forest = self.forest

        def predict_next_step(features: pd.DataFrame) -> np.ndarray:
            return forest.predict(features[list(FEATURES)].to_numpy().T)

        imputed = impute_covariates(readings, self.encoder.temperature_c)
        future_df = self.encoder.codes.encode_future(
            build_future_covariates(imputed, self.profiles, horizon_hours)
        )
        inputs_df = future_df.selectExpr(
            *READING_KEY, *(f"double({name}) AS {name}" for name in KNOWN_FEATURES)
        )
        predictions_df = roll_lag_model(
            readings, predict_next_step, horizon_hours, inputs_df
        )
        return predictions_df.select(
            *READING_KEY, "step", *margin_band(F.col("prediction_kwh"), self.margin_kwh)
        )

    def backtest(self, readings: Panel, is_target: Column) -> DataFrame:
        """Score the target readings, flagging sites not seen during training with ``is_new_site``."""
        design = self.encoder.target_rows(readings, is_target)
        targets_df = design.withColumn("is_new_site", F.col("site_code") == UNSEEN_CODE)
        scored_df = apply_forest(
            self.forest, targets_df, (*DEMAND_COLUMNS, "is_new_site")
        )
        return scored_df.select(
            *DEMAND_COLUMNS,
            *margin_band(F.col("fitted_kwh"), self.margin_kwh),
            "is_new_site",
        )

    def save(self, folder: str) -> None:
        model_parts = {
            "profiles": self.profiles,
            "margin_kwh": self.margin_kwh,
            "forest": self.forest.to_document(),
        }
        save_artifact(folder, self.encoder.to_parts() | model_parts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel:
        artifact = load_artifact(spark, folder)
        forest = Forest.from_document(artifact["forest"])
        encoder = FeatureEncoder.from_parts(artifact)
        return cls(forest, encoder, artifact["profiles"], artifact["margin_kwh"])
