"""Skew detection: find sites too large for a single task in one cheap pass over the key columns."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.scaling.joins import look_up
from wattmend.scaling.limits import max_broadcast_rows, max_group_rows
from wattmend.sources.scratch import stage

_MAX_LISTED_SITES = 1000


class TimeRange(NamedTuple):
    """The earliest and latest timestamps in a set of readings; both are None if it is empty."""

    first: datetime | None
    last: datetime | None


@dataclass(frozen=True)
class TableStats:
    """Size statistics for a telemetry table. They remain upper bounds for any subset of its rows.

    A site is *skewed* if its row count exceeds the per-task limit. ``crowded`` holds the skewed site IDs
    as a list, or as a DataFrame when there are too many to collect to the driver.
    """

    rows: int
    largest_site_rows: int
    crowded_sites: int
    crowded: list[str] | DataFrame
    span: TimeRange

    @classmethod
    def take(cls, df: DataFrame) -> TableStats:
        """Compute statistics for ``df``, whose ``site_id`` and ``timestamp`` must be non-null."""
        spark = df.sparkSession
        site_stats = df.groupBy("site_id").agg(
            F.expr("count(*) AS rows"),
            F.expr("min(timestamp) AS first"),
            F.expr("max(timestamp) AS last"),
        )
        is_skewed = f"rows > {max_group_rows(spark)}"
        max_collected_sites = min(_MAX_LISTED_SITES, max_broadcast_rows(spark))
        # The rollup's grand total gives table-wide statistics; rows with a non-null site_id are the skewed sites.
        grouped = site_stats.withColumn(
            "site_id", F.expr(f"IF({is_skewed}, site_id, NULL)")
        ).rollup("site_id")
        rollup_stats = grouped.agg(
            F.expr("grouping(site_id) AS is_total"),
            F.expr("sum(rows) AS rows"),
            F.expr("max(rows) AS largest"),
            F.expr(f"count_if({is_skewed}) AS crowded_sites"),
            F.expr("min(first) AS first"),
            F.expr("max(last) AS last"),
        )
        stats_rows = rollup_stats.orderBy(F.desc("is_total")).take(
            max_collected_sites + 2
        )
        if not stats_rows or not stats_rows[0].rows:
            return cls(0, 0, 0, [], TimeRange(None, None))

        totals = stats_rows[0]
        if totals.crowded_sites <= max_collected_sites:
            skewed_sites = [
                row.site_id for row in stats_rows if row.site_id is not None
            ]
        else:
            skewed_sites = stage(
                site_stats.where(is_skewed).select("site_id"), "crowded-sites"
            )
        return cls(
            totals.rows,
            totals.largest,
            totals.crowded_sites,
            skewed_sites,
            TimeRange(totals.first, totals.last),
        )

    @property
    def crowded_rows(self) -> int:
        """An upper bound on the total row count of all skewed sites."""
        return min(self.rows, self.crowded_sites * self.largest_site_rows)

    @property
    def crowded_hours(self) -> int:
        """An upper bound on the number of hourly buckets with readings, summed over all skewed sites."""
        first, last = self.span
        hours = (last - first) // timedelta(hours=1) + 2 if first else 0
        return min(self.crowded_rows, self.crowded_sites * hours)

    def only(self, df: DataFrame, *, crowded: bool) -> DataFrame:
        """Filter ``df`` to skewed sites if ``crowded`` is true, otherwise to non-skewed sites."""
        if isinstance(self.crowded, list):
            is_skewed = F.col("site_id").isin(self.crowded)
            return df.where(is_skewed if crowded else ~is_skewed)
        return look_up(
            df,
            self.crowded,
            ["site_id"],
            table_rows=self.crowded_sites,
            spread_by="timestamp" if "timestamp" in df.columns else "site_id",
            how="left_semi" if crowded else "left_anti",
        ).select(*df.columns)
