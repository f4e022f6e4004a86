"""Tests that per-site operators scale their partition count with the input size."""

import pytest
from pyspark.sql import functions as F

from wattmend.operators.drift import drift_history
from wattmend.operators.repair import escalate
from wattmend.panel import Panel
from wattmend.scaling.limits import TASK_ROWS_SETTING
from wattmend.schemas import DEMAND_COLUMNS

SITE_ROWS, TASK_SITES = 2, 200


@pytest.mark.parametrize("operator", [drift_history, escalate])
def test_partition_size_stays_near_configured_rows_per_task(spark, operator):
    session = spark.newSession()
    num_tasks = 3 * max(spark.sparkContext.defaultParallelism, 8)
    session.conf.set(TASK_ROWS_SETTING, SITE_ROWS * TASK_SITES)
    synthetic_df = session.range(num_tasks * TASK_SITES * SITE_ROWS).selectExpr(
        f"string(id div {SITE_ROWS}) AS site_id",
        f"make_timestamp_ntz(2024, 3, 4, int(id % {SITE_ROWS}), 0, 0) AS timestamp",
        "1D AS demand_kwh",
    )
    result_df = operator(Panel.of(synthetic_df, DEMAND_COLUMNS))
    sites_per_partition = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(sites_per_partition) == num_tasks * TASK_SITES
        and max(sites_per_partition) < 1.5 * TASK_SITES
    )
