"""Prediction intervals for point forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.scaling.quantiles import exact_quantile
from wattmend.schemas import PREDICTION_COLUMNS

# Multipliers for the proportional band, and the absolute-error quantile used for a fitted margin.
LOWER_FACTOR = 0.85
UPPER_FACTOR = 1.15
MARGIN_QUANTILE = 0.9


def _alias_band_columns(*columns: Column) -> list[Column]:
    return [
        column.alias(name)
        for name, column in zip(PREDICTION_COLUMNS, columns, strict=True)
    ]


def proportional_band(prediction: Column) -> list[Column]:
    """Return the prediction with lower and upper bounds at a fixed percentage below and above it."""
    return _alias_band_columns(
        prediction, prediction * LOWER_FACTOR, prediction * UPPER_FACTOR
    )


def margin_band(raw_prediction: Column, margin_kwh: float) -> list[Column]:
    """Return the prediction with bounds ``margin_kwh`` below and above it, all clipped to be non-negative."""
    zero = F.lit(0.0)
    prediction = F.greatest(raw_prediction, zero)
    return _alias_band_columns(
        prediction, F.greatest(prediction - margin_kwh, zero), prediction + margin_kwh
    )


def compute_error_margin(fitted_df: DataFrame) -> float:
    """Return the exact ``MARGIN_QUANTILE`` of ``abs(demand_kwh - fitted_kwh)``, or 0 if there are no values."""
    return compute_residual_margin(
        fitted_df.selectExpr("demand_kwh - fitted_kwh AS residual")
    )


def compute_residual_margin(residuals_df: DataFrame) -> float:
    """Return the exact ``MARGIN_QUANTILE`` of ``abs(residual)``, or 0 if there are no values."""
    return (
        exact_quantile(
            residuals_df.selectExpr("abs(residual) AS error_kwh"),
            "error_kwh",
            MARGIN_QUANTILE,
        )
        or 0.0
    )
