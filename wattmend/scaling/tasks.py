"""Repartitioning that keeps task size bounded as the input grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattmend.scaling.limits import max_task_rows, shuffle_partitions


def needs_more_partitions(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` is too large for one task per core or per shuffle partition, whichever is fewer."""
    return row_count > max_task_rows(spark) * min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )


def repartition_bounded(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Repartition ``df`` (at most ``max_rows`` rows) by ``keys``, replacing a later window's or aggregate's shuffle.

    Spark sizes tasks by compressed bytes and caps the partition count, so each task could get millions of narrow
    rows to sort and hash. A DataFrame that is small enough for one task per core is returned unchanged.
    """
    spark = df.sparkSession
    return (
        df.repartition(math.ceil(max_rows / max_task_rows(spark)), *keys)
        if needs_more_partitions(spark, max_rows)
        else df
    )
