"""Exact quantiles of groups too large for one task.

Spark's ``percentile`` holds every distinct value of a group in memory. Clamping the values to a bracket
around the quantile preserves the quantile while leaving few distinct values. Quantile sketches first
narrow the bracket, by about 100x per pass, and ``percentile`` then runs on the clamped values.
No pass shuffles the input rows as long as the brackets are small enough to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.scaling.joins import look_up
from wattmend.scaling.limits import max_group_rows
from wattmend.sources.scratch import stage

_GRID_STEPS = 512
_GRID = ", ".join(f"{step / _GRID_STEPS}D" for step in range(_GRID_STEPS + 1))
_SKETCH_ACCURACY = 4 * _GRID_STEPS
# A new bracket spans at most four grid steps, plus the sketch's error at each end.
_REDUCTION_PER_PASS = _GRID_STEPS // 5


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], level: float, *, groups: int, group_rows: int
) -> DataFrame:
    """Return the interpolated quantile of ``value`` per key as ``quantile``. Values must be finite; nulls are ignored.

    ``groups`` and ``group_rows`` are upper bounds on the number of keys and on the rows per key.
    """
    bracketed = _with_bounds(df, -math.inf, math.inf)
    num_passes = _passes_needed(df.sparkSession, group_rows)
    if num_passes and _is_low_cardinality(
        df.sparkSession, df.selectExpr("approx_count_distinct(value)").first()[0]
    ):
        num_passes = 0
    for _ in range(num_passes):
        brackets = stage(_narrow(bracketed, keys, level), "brackets")
        bracketed = look_up(
            df, brackets, keys, table_rows=groups, spread_by=F.struct(*df.columns)
        )
    return _quantile_from_counts(bracketed, keys, level)


def exact_quantile(df: DataFrame, column: str, level: float) -> float | None:
    """Return the exact quantile of ``column`` over the whole DataFrame, or None if it has no non-null values."""
    values = df.select(F.col(column).alias("value"))
    row_count, distinct_count = values.selectExpr(
        "count(value)", "approx_count_distinct(value)"
    ).first()
    bracketed = _with_bounds(values, -math.inf, math.inf)
    if not _is_low_cardinality(df.sparkSession, distinct_count):
        for _ in range(_passes_needed(df.sparkSession, row_count)):
            bracketed = _with_bounds(values, *_narrow(bracketed, [], level).first())
    return _quantile_from_counts(bracketed, [], level).first()["quantile"]


def _is_low_cardinality(spark: SparkSession, distinct_values: int) -> bool:
    """Return whether narrowing can be skipped. Sensors often have few distinct values regardless of row count."""
    return 2 * distinct_values <= max_group_rows(spark)


def _passes_needed(spark: SparkSession, rows: int) -> int:
    return math.ceil(
        math.log(max(rows / max_group_rows(spark), 1), _REDUCTION_PER_PASS)
    )


def _with_bounds(df: DataFrame, low: float, high: float) -> DataFrame:
    return df.withColumns({"low": F.lit(low), "high": F.lit(high)})


def _quantile_from_counts(
    bracketed: DataFrame, keys: Sequence[str], level: float
) -> DataFrame:
    clamped = F.expr(
        "CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END"
    )
    value_counts = bracketed.groupBy(*keys, clamped.alias("value")).count()
    return value_counts.groupBy(*keys).agg(
        F.percentile("value", level, F.col("count")).alias("quantile")
    )


def _narrow(bracketed: DataFrame, keys: Sequence[str], level: float) -> DataFrame:
    """Return tighter ``low`` and ``high`` bounds that still enclose both values the quantile is interpolated from.

    Values equal to a bound are excluded from the sketch, so that ties cannot stall convergence.
    """
    interior_expr = "IF(value > low AND value < high, value, NULL)"
    sketches = bracketed.groupBy(*keys, "low", "high").agg(
        F.expr(f"{level}D * (count(value) - 1) - count_if(value <= low) AS position"),
        F.expr(f"greatest(count({interior_expr}), 1) / {_GRID_STEPS} AS step_rows"),
        F.expr(
            f"percentile_approx({interior_expr}, array({_GRID}), {_SKETCH_ACCURACY}) AS grid"
        ),
    )
    low_index = (
        f"least(greatest(floor(floor(position) / step_rows) - 1, -1), {_GRID_STEPS})"
    )
    high_index = f"greatest(least(ceil((ceil(position) + 1) / step_rows) + 1, {_GRID_STEPS + 1}), 0)"
    return sketches.selectExpr(
        *keys,
        f"coalesce(get(grid, int({low_index})), low) AS low",
        f"coalesce(get(grid, int({high_index})), high) AS high",
    )
