"""Tests for a skewed site with too many readings to process in one task per core, using synthetic data."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from wattmend import panel
from wattmend.operators import repair
from wattmend.scaling.limits import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from wattmend.schemas import DEMAND_COLUMNS
from wattmend.sources.scratch import stage

HOURS = 100


@pytest.fixture(scope="module")
def readings(spark):
    """Return one deduplicated reading per minute, with demand equal to the minute of the hour.

    Each reading supersedes an earlier delivery with demand -1. The first timestamp has many such duplicates.
    """
    session = spark.newSession()
    num_readings = 60 * HOURS
    max_task_rows = num_readings // max(spark.sparkContext.defaultParallelism, 4)
    session.conf.set(GROUP_ROWS_SETTING, 1_000)
    session.conf.set(TASK_ROWS_SETTING, max_task_rows)
    deliveries = session.range(
        -num_readings, 2 * num_readings, numPartitions=2
    ).selectExpr(
        "id AS reading_id",
        "'campus' AS site_id",
        f"timestampadd(MINUTE, greatest(id, 0) % {num_readings}, TIMESTAMP_NTZ '2024-03-04') AS timestamp",
        f"double(IF(id < {num_readings}, -1, id % 60)) AS demand_kwh",
    )
    with patch.object(panel, "stage", wraps=panel.stage) as stage_spy:
        latest_readings = panel.Panel.of(
            stage(deliveries, "deliveries"), DEMAND_COLUMNS, counted=True
        )
    partition_counts = (
        stage_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] <= max_task_rows
    assert (
        latest_readings.rows.agg(F.sum("delivered_rows")).first()[0] == 3 * num_readings
    )
    return latest_readings.drop("delivered_rows")


def test_escalation_uses_only_latest_readings(readings):
    site = repair.escalate(readings, max_attempts=1).first()
    assert (site.rounds, site.low_rows_before, site.low_rows_after, site.outcome) == (
        1,
        24 * HOURS,
        0,
        "healed",
    )
    assert site.demand_total_kwh == 29.5 * (60 * HOURS - 36) + sum(range(24, 60))
