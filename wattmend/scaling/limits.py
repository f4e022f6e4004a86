"""Tuning settings that control the library's query plans. None of them affects results."""

from pyspark.sql import SparkSession

GROUP_ROWS_SETTING = "spark.wattmend.maxGroupRows"
BROADCAST_ROWS_SETTING = "spark.wattmend.maxBroadcastRows"
TASK_ROWS_SETTING = "spark.wattmend.maxTaskRows"

_READINGS_PER_SUMMARY = 16


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may hold.

    An hourly meter takes 17 years to reach the default, so only high-frequency sites exceed it.
    """
    return int(spark.conf.get(GROUP_ROWS_SETTING, "150000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a broadcast lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "100000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the approximate row limit per task when a large table is shuffled by key."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "600000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def summary_partitions(spark: SparkSession) -> int:
    """Return a partition count that uses every core for per-site summaries, which are far smaller than the readings."""
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark) // _READINGS_PER_SUMMARY,
    )
