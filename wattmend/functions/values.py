"""Null and non-finite value handling, and general column helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.scaling.limits import shuffle_partitions

_MAX_ARRAY_LENGTH = 1024


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null so that aggregates skip them."""
    double_expr = f"CAST({column} AS double)"
    return F.expr(f"IF(abs({double_expr}) < double('Infinity'), {double_expr}, NULL)")


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return F.coalesce(value, F.lit(0))


def holds(condition: Column | str) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    The range is split into chunks and repartitioned first, so that an outlier date causes neither a huge
    array nor a skewed task.
    """
    chunks_df = df.withColumn(
        "_from", F.explode(F.sequence(first, last, F.lit(_MAX_ARRAY_LENGTH)))
    )
    chunk_values = F.sequence(
        "_from", F.least(F.col("_from") + (_MAX_ARRAY_LENGTH - 1), last)
    )
    repartitioned_df = chunks_df.repartition(shuffle_partitions(df.sparkSession))
    return repartitioned_df.withColumn(output_col, F.explode(chunk_values)).drop(
        "_from"
    )
