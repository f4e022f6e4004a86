"""Skew-resistant lookup joins and deduplication, which avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.scaling.limits import max_broadcast_rows, shuffle_partitions

_SALTS_PER_PARTITION = 4


def keep_newest(
    frame: DataFrame, keys: Sequence[str], version: str, *also: Column
) -> DataFrame:
    """Return the full row with the highest ``version`` per key, with the aggregates in ``also`` as extra columns.

    Rows that tie must be exact duplicates. Partial aggregation collapses duplicates before the shuffle.
    """
    latest_values = [
        F.max_by(name, version).alias(name)
        for name in frame.columns
        if name not in keys
    ]
    latest = frame.groupBy(*keys).agg(*latest_values, *also)
    return latest.select(*frame.columns, *latest.columns[len(frame.columns) :])


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    table_rows: int,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, tolerating skewed join keys in ``rows``.

    ``table_rows`` is a known upper bound on the table's row count. A table within the broadcast limit is
    broadcast. Otherwise the join is salted: ``spread_by``, any value that varies within a key, determines
    a row's salt, and each lookup row is replicated only for the salts that occur with its key.
    """
    spark = rows.sparkSession
    if table_rows <= max_broadcast_rows(spark):
        return rows.join(F.broadcast(table), list(on), how)
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(spark)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts))
    )
    salted_table = salted_rows.select(*on, "_salt").distinct().join(table, list(on))
    return salted_rows.join(salted_table, [*on, "_salt"], how).drop("_salt")
