"""Tests for per-task memory use (input rows, sort buffers and hash tables), using synthetic readings."""

import re

import pytest
from pyspark.sql import functions as F
from wattmend.operators.repair import escalate
from wattmend.panel import Panel
from wattmend.scaling.limits import GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from wattmend.schemas import DEMAND_COLUMNS

COMPOSITE_KEY_HASH_AGG_PATTERN = re.compile(r"HashAggregate\(keys=\[site_id#\d+,")
# Two readings in hour 0, one in hour 1, two in hour 4 and one in hour 6.
IRREGULAR_READING_EXPRS = {
    "minutes": "array(0, 30, 60, 250, 299, 360)[n]",
    "demand": "array(NULL, NULL, 3, 4, 8, NULL)[n]",
}


def create_session_with_conf(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def fleet(
    session, num_sites, rows_per_site, minutes="60 * n", demand="10", store=False
):
    """Build a panel of identical sites.

    ``minutes`` and ``demand`` are SQL expressions over ``n``, the zero-based row index within each site.
    """
    indexed_df = session.range(num_sites * rows_per_site).selectExpr(
        f"id div {rows_per_site} AS site", f"id % {rows_per_site} AS n"
    )
    telemetry_df = indexed_df.selectExpr(
        "string(site) AS site_id",
        f"timestampadd(MINUTE, {minutes}, TIMESTAMP_NTZ '2024-01-01') AS timestamp",
        f"double({demand}) AS demand_kwh",
    )
    return Panel.of(telemetry_df, DEMAND_COLUMNS, store=store)


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_repair_attempts_share_one_sort(spark, capsys):
    result_df = escalate(fleet(spark, 1, 240, demand="IF(n % 24 < 6, 1, 10)"))
    assert capture_plan(result_df, capsys).count("Sort [") == 2
    assert result_df.collect() == [("0", 3, 60, 60, 1860.0, "escalate")]


def test_skewed_site_does_not_retain_broadcast_joins_from_earlier_attempts(
    spark, capsys
):
    session = create_session_with_conf(spark, {GROUP_ROWS_SETTING: 100})
    result_df = escalate(
        fleet(session, 1, 240, demand="IF(n % 24 < 6, 1, 10)"), max_attempts=2
    )
    assert capture_plan(result_df, capsys).count("BroadcastHashJoin") == 1
    assert result_df.collect() == [("0", 2, 60, 60, 1860.0, "escalate")]


@pytest.mark.parametrize("store", [False, True])
def test_partition_size_is_bounded_with_fewer_shuffle_partitions_than_cores(
    spark, store
):
    session = create_session_with_conf(
        spark, {TASK_ROWS_SETTING: 400, "spark.sql.shuffle.partitions": 1}
    )
    assert max_partition_rows(escalate(fleet(session, 400, 2, store=store))) < 300
