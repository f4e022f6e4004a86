"""Feature engineering for the tree models: imputed covariates, category codes, lags and rolling statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.functions.clock import calendar_columns
from wattmend.operators.anomalies import with_site_median
from wattmend.panel import Panel
from wattmend.scaling.joins import look_up
from wattmend.scaling.numbering import with_row_number
from wattmend.scaling.quantiles import exact_quantile
from wattmend.session import run_in_parallel
from wattmend.sources.scratch import stage

# Input features of the tree models, in design matrix column order.
FEATURES = (
    "site_code",
    "tariff_code_num",
    "hour",
    "day_of_week",
    "month",
    "is_holiday",
    "is_weekend",
    "temperature_c",
    "solar_kw",
    "battery_soc",
    "lag_1",
    "lag_24",
    "rolling_mean_24",
    "rolling_std_24",
)
# Features that do not depend on lagged demand.
KNOWN_FEATURES = FEATURES[:-4]

# Defaults for null covariates. The temperature default applies only if all temperatures are null.
FILL_VALUES = {
    "temperature_c": 20.0,
    "solar_kw": 0.0,
    "battery_soc": 0.5,
    "tariff_code": "unknown",
    "is_holiday": False,
}

UNSEEN_CODE = -1
ROLLING_READINGS = 24
ROLLING_MIN_PERIODS = 6


def fleet_median_temperature(readings: Panel) -> float:
    """Return the exact median temperature across all sites, used to impute missing temperatures."""
    temperatures = (
        readings.rows
        if readings.is_stored
        else stage(readings.rows.select("temperature_c"), "weather")
    )
    median = exact_quantile(temperatures, "temperature_c", 0.5)
    return FILL_VALUES["temperature_c"] if median is None else median


def impute_covariates(readings: Panel, temperature_c: float) -> Panel:
    """Impute null covariates. Demand is never imputed."""
    fill_values = FILL_VALUES | {"temperature_c": temperature_c}
    return readings.with_columns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def build_category_codes(readings: Panel) -> DataFrame:
    """Assign zero-based ordinal codes to the distinct sites and, separately, tariffs, in code point order."""
    tariff = F.coalesce("tariff_code", F.lit(FILL_VALUES["tariff_code"])).alias(
        "tariff_code"
    )
    site_tariffs = readings.rows.select("site_id", tariff).distinct()
    categories = site_tariffs.unpivot(
        [], ["site_id", "tariff_code"], "column_name", "category"
    ).distinct()
    return with_row_number(categories, "column_name", "category", "code", groups=2)


def demand_lag_columns(window_spec: str, num_lags: int) -> dict[str, Column]:
    """Return ``num_lags`` demand lags (``back_1``, ``back_2``, ...) and their non-null count (``known``).

    ``window_spec`` is a SQL window clause ordered by time. Arithmetic on lag columns is several times
    faster than a sliding window frame, which Spark re-aggregates for every row.
    """
    running_count_template = f"count(demand_kwh) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {{}} PRECEDING)"
    lags = {
        f"back_{n}": F.expr(f"lag(demand_kwh, {n}) OVER ({window_spec})")
        for n in range(1, num_lags + 1)
    }
    return lags | {
        "known": F.expr(
            f"{running_count_template.format(1)} - {running_count_template.format(num_lags + 1)}"
        )
    }


def with_lags(readings: Panel) -> Panel:
    """Add the four lag and rolling features, without imputing nulls.

    Windows are row-based rather than time-based, and exclude the current row.
    """
    lag_columns = [f"back_{n}" for n in range(1, ROLLING_READINGS + 1)]
    output_columns = [*readings.regular.columns, "lag_1", "lag_24"]

    def add_rolling_stats(df: DataFrame) -> DataFrame:
        # Shift values by a demand from the window before summing, so a constant window has exactly zero variance.
        anchored = df.selectExpr(
            "*",
            f"{lag_columns[0]} AS lag_1",
            f"{lag_columns[-1]} AS lag_24",
            f"coalesce({', '.join(lag_columns)}, 0) AS anchor",
        )
        shifted = anchored.withColumns(
            {name: F.expr(f"coalesce({name}, anchor) - anchor") for name in lag_columns}
        )
        sums = shifted.selectExpr(
            "*",
            f"{' + '.join(lag_columns)} AS total",
            f"{' + '.join(f'{name} * {name}' for name in lag_columns)} AS squares",
        )
        has_min_periods = f"known >= {ROLLING_MIN_PERIODS}"
        return sums.selectExpr(
            *output_columns,
            f"IF({has_min_periods}, (anchor * known + total) / known, NULL) AS rolling_mean_24",
            f"IF({has_min_periods}, sqrt((squares - total * total / known) / (known - 1)), NULL) AS rolling_std_24",
        )

    lagged = readings.with_trailing(
        ROLLING_READINGS,
        lambda window_spec: demand_lag_columns(window_spec, ROLLING_READINGS),
    )
    return lagged.transform(add_rolling_stats)


def fill_lags(lagged: Panel) -> Panel:
    """Impute null lag features from the preceding lag feature, then ``site_median_kwh``, then 0.

    A null rolling standard deviation is always set to 0.
    """
    imputed_columns = {
        "lag_1": F.expr("coalesce(lag_1, site_median_kwh, 0)"),
        "lag_24": F.expr("coalesce(lag_24, lag_1, site_median_kwh, 0)"),
        "rolling_mean_24": F.expr(
            "coalesce(rolling_mean_24, lag_24, lag_1, site_median_kwh, 0)"
        ),
        "rolling_std_24": F.expr("coalesce(rolling_std_24, 0)"),
    }
    return lagged.with_columns(imputed_columns).drop("site_median_kwh")


@dataclass(frozen=True)
class CategoryCodes:
    """A materialized lookup ``table`` from :func:`build_category_codes`, with its number of distinct tariffs."""

    table: DataFrame
    tariff_count: int

    @classmethod
    def fit(cls, readings: Panel) -> CategoryCodes:
        table = stage(build_category_codes(readings), "codes")
        return cls(table, table.where("column_name = 'tariff_code'").count())

    def encode(self, readings: Panel) -> Panel:
        """Add ``site_code`` and ``tariff_code_num``, using ``UNSEEN_CODE`` for unseen categories."""
        return readings.join(self._of("site_id", "site_code")).transform(self._finish)

    def encode_future(self, future: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but for future rows, where each site has few rows and skew is not a concern."""
        return self._finish(
            future.join(self._of("site_id", "site_code"), "site_id", "left")
        )

    def encode_tariffs(self, df: DataFrame) -> DataFrame:
        """Add only ``tariff_code_num``."""
        encoded = look_up(
            df.fillna({"tariff_code": FILL_VALUES["tariff_code"]}),
            self._of("tariff_code", "tariff_code_num"),
            ["tariff_code"],
            table_rows=self.tariff_count,
            spread_by=F.struct("site_id", "timestamp"),
        )
        return encoded.fillna({"tariff_code_num": UNSEEN_CODE})

    def _of(self, category_column: str, code_column: str) -> DataFrame:
        codes = self.table.where(f"column_name = '{category_column}'")
        return codes.selectExpr(
            f"category AS {category_column}", f"code AS {code_column}"
        )

    def _finish(self, with_site_codes: DataFrame) -> DataFrame:
        return self.encode_tariffs(with_site_codes).fillna({"site_code": UNSEEN_CODE})


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoding state fitted at training time and reused at inference to keep features consistent."""

    codes: CategoryCodes
    temperature_c: float

    @classmethod
    def fit(cls, readings: Panel) -> FeatureEncoder:
        fit_tasks = (
            lambda: CategoryCodes.fit(readings),
            lambda: fleet_median_temperature(readings),
        )
        return cls(*run_in_parallel(readings.spark, *fit_tasks))

    def to_parts(self) -> dict[str, Any]:
        """Return the state to save in a model artifact to restore this encoder."""
        return {
            "codes": self.codes.table,
            "tariff_count": self.codes.tariff_count,
            "temperature_c": self.temperature_c,
        }

    @classmethod
    def from_parts(cls, parts: Mapping[str, Any]) -> FeatureEncoder:
        return cls(
            CategoryCodes(parts["codes"], parts["tariff_count"]), parts["temperature_c"]
        )

    def _complete(self, lagged: Panel) -> Panel:
        encoded = self.codes.encode(
            impute_covariates(fill_lags(lagged), self.temperature_c)
        )
        double_casts = {name: F.expr(f"double({name})") for name in KNOWN_FEATURES}
        return encoded.with_columns(calendar_columns()).with_columns(double_casts)

    def design_matrix(self, readings: Panel) -> DataFrame:
        """Compute all ``FEATURES`` for each reading, as non-null doubles."""
        return self._complete(
            with_lags(with_site_median(readings.sorted_by_site()))
        ).rows

    def target_rows(self, readings: Panel, is_target: Column) -> DataFrame:
        """Return the :meth:`design_matrix` rows matching ``is_target``, without computing lags for the full history."""
        with_lookback = (
            with_site_median(readings)
            .with_columns({"is_target": is_target})
            .up_to("is_target", ROLLING_READINGS)
        )
        return self._complete(with_lags(with_lookback).where("is_target")).rows

    def latest_rows(self, readings: Panel) -> DataFrame:
        """Return each site's latest :meth:`design_matrix` row, without building the earlier ones."""
        recent = with_site_median(readings).latest(ROLLING_READINGS + 1)
        return self._complete(with_lags(recent).latest(1)).rows
