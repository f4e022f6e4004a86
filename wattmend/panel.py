"""Multi-site time series, with the skew-aware per-site operations that the rest of the library builds on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wattmend.functions.clock import hour_of_day, reading_date
from wattmend.functions.values import alias_columns
from wattmend.scaling import crowded as spread
from wattmend.scaling.census import TableStats, TimeRange
from wattmend.scaling.joins import look_up
from wattmend.scaling.numbering import with_row_number, running_count
from wattmend.scaling.ranking import top_n_per_key, lookback_start_times
from wattmend.scaling.tasks import repartition_bounded, needs_more_partitions
from wattmend.schemas import READING_KEY
from wattmend.session import disable_union_output_partitioning
from wattmend.sources.scratch import stage

HAS_KEY = "site_id IS NOT NULL AND timestamp IS NOT NULL"

# Time periods that can be used as a grouping key in addition to site_id.
_PERIOD_FUNCTIONS = {"hour": hour_of_day, "date": reading_date}


@dataclass(frozen=True)
class Panel:
    """Readings unique by site and timestamp, split into two DataFrames with the same schema to handle skew.

    ``regular`` holds the sites that fit in one task. They use plain windows and aggregations by site,
    so chained operations share one shuffle. ``crowded`` holds the skewed sites, or is None if there are
    none. It produces the same results using plans that distribute each site across the cluster.

    Operations on ``regular`` are lazy. Those on ``crowded`` may eagerly run jobs to materialize small aggregates.
    """

    regular: DataFrame
    crowded: DataFrame | None
    census: TableStats
    is_filtered: bool = False
    is_stored: bool = False
    period: str | None = None

    @classmethod
    def of(
        cls,
        telemetry: DataFrame,
        columns: Iterable[str] | None = None,
        *,
        counted: bool = False,
        store: bool = False,
    ) -> Panel:
        """Build a panel by deduplicating raw telemetry, keeping ``columns`` (all columns by default).

        Rows with a null site or timestamp are dropped. For duplicate keys, the row with the highest
        ``reading_id`` is kept; without that column the choice is arbitrary but deterministic.
        ``counted`` adds the number of input rows per key as ``delivered_rows``. ``store`` materializes
        the result, which is cheaper than calling :meth:`stored` afterwards.
        """
        columns = list(columns or telemetry.columns)
        versioned_df = telemetry.where(HAS_KEY).select(
            *columns, row_version(telemetry).alias("_version")
        )
        raw_panel = cls._divide(versioned_df, TableStats.take(versioned_df))
        output_columns = [*columns, "delivered_rows"] if counted else columns

        def deduplicate_skewed(rows: DataFrame) -> DataFrame:
            """Deduplicate skewed sites and always materialize them, since most operations scan them several times."""
            deduplicated_df = spread.deduplicate_readings(
                rows, "_version", raw_panel.census.crowded_rows
            )
            return stage(deduplicated_df.select(*output_columns), "crowded-readings")

        with_next_df = (
            repartition_bounded(raw_panel.regular, ["site_id"], raw_panel.census.rows)
            .selectExpr(
                "*",
                "lead(timestamp) OVER (PARTITION BY site_id ORDER BY timestamp, _version) AS _next",
            )
            .selectExpr(
                "*", "count(*) OVER (PARTITION BY site_id, timestamp) AS delivered_rows"
            )
        )
        regular = with_next_df.where("_next IS DISTINCT FROM timestamp").select(
            *output_columns
        )
        panel = raw_panel._derive(
            stage(regular, "readings") if store else regular, deduplicate_skewed
        )
        return replace(panel, is_stored=store)

    @classmethod
    def as_is(cls, readings: DataFrame) -> Panel:
        """Build a panel from a materialized table that needs no deduplication."""
        return replace(cls._divide(readings, TableStats.take(readings)), is_stored=True)

    @classmethod
    def _divide(cls, rows: DataFrame, stats: TableStats) -> Panel:
        if not stats.crowded_sites:
            return cls(rows, None, stats)
        disable_union_output_partitioning(rows.sparkSession)
        return cls(
            stats.only(rows, crowded=False), stats.only(rows, crowded=True), stats
        )

    @property
    def spark(self) -> SparkSession:
        return self.regular.sparkSession

    @property
    def rows(self) -> DataFrame:
        """All readings as one DataFrame."""
        return self._gather(self.regular, lambda rows: rows)

    def span(self) -> TimeRange:
        """Return the minimum and maximum timestamp across all readings."""
        if not self.is_filtered:
            return self.census.span
        return TimeRange(
            *self.rows.selectExpr("min(timestamp)", "max(timestamp)").first()
        )

    def stored(self, writer: Callable[[DataFrame], DataFrame] | None = None) -> Panel:
        """Materialize the readings for reuse across several actions.

        They are written to scratch space by default. A custom ``writer`` must write them elsewhere and
        return the DataFrame read back from that location.
        """
        if self.is_stored and writer is None:
            return self
        materialized_df = writer(self.rows) if writer else stage(self.rows, "readings")
        return replace(
            self._divide(materialized_df, self.census),
            is_filtered=self.is_filtered,
            is_stored=True,
        )

    def with_crowded_stored(self) -> Panel:
        """Materialize the skewed sites so that later passes do not reload every upstream lookup table."""
        return self._derive(self.regular, lambda rows: stage(rows, "crowded-readings"))

    def sorted_by_site(self) -> Panel:
        """Repartition a large materialized panel into bounded partitions, sorted once for chained windows by site."""
        if not (self.is_stored and needs_more_partitions(self.spark, self.census.rows)):
            return self
        partitioned_df = repartition_bounded(
            self.regular, ["site_id"], self.census.rows
        )
        return self._derive(
            partitioned_df.sortWithinPartitions(*READING_KEY), lambda rows: rows
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Panel:
        """Apply a row-wise transformation, which must preserve every row and its key."""
        return self._derive(func(self.regular), func)

    def select(self, *columns: Column | str) -> Panel:
        return replace(
            self.transform(lambda rows: rows.select(*columns)), is_stored=self.is_stored
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Panel:
        return replace(
            self.transform(lambda rows: rows.withColumns(columns)),
            is_stored=self.is_stored,
        )

    def with_period(self, per: str) -> Panel:
        """Add the ``"hour"`` or ``"date"`` column once, so that chained operations grouped by it share one sort."""
        return replace(self.with_columns({per: _PERIOD_FUNCTIONS[per]()}), period=per)

    def drop(self, *columns: str) -> Panel:
        return replace(
            self.transform(lambda rows: rows.drop(*columns)), is_stored=self.is_stored
        )

    def where(self, condition: Column | str) -> Panel:
        filtered = self.transform(lambda rows: rows.where(condition))
        return replace(filtered, is_filtered=True, is_stored=self.is_stored)

    def join(self, sites: DataFrame, how: str = "left") -> Panel:
        """Join a table with at most one row per ``site_id``."""

        def join_skewed(rows: DataFrame) -> DataFrame:
            lookup_df = self.census.only(sites, crowded=True)
            return look_up(
                rows,
                lookup_df,
                ["site_id"],
                table_rows=self._groups(),
                spread_by="timestamp",
                how=how,
            )

        joined = self._derive(self.regular.join(sites, "site_id", how), join_skewed)
        return joined if how == "left" else replace(joined, is_filtered=True)

    def per_site(
        self,
        func: Callable[[DataFrame], DataFrame],
        skewed_func: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Apply a function that processes each site independently, and union the results.

        Unlike calling it on :attr:`rows`, this reuses the partitioning of the regular sites.
        If ``func`` is not skew-safe (as partial aggregations are), pass ``skewed_func`` for the skewed sites.
        """
        return self._gather(func(self.regular), skewed_func or func)

    def aggregate(
        self, aggregates: Mapping[str, Column], *group_by: Column | str
    ) -> DataFrame:
        """Aggregate by site and ``group_by``. The aggregation buffers must be bounded in size."""
        return self.per_site(
            lambda rows: rows.groupBy("site_id", *group_by).agg(
                *alias_columns(aggregates)
            )
        )

    def medians(
        self,
        values: Mapping[str, Column],
        per: str | None = None,
        also: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Compute exact medians and any aggregates in ``also`` by site, or by site and ``"hour"`` or ``"date"``."""
        panel, keys = self._grouped(per)
        extra_aggs = alias_columns(also or {})

        def aggregate_skewed(rows: DataFrame) -> DataFrame:
            medians_df = spread.medians(
                rows, keys, values, self._groups(per), self.census.largest_site_rows
            )
            return (
                medians_df.join(rows.groupBy(*keys).agg(*extra_aggs), keys)
                if extra_aggs
                else medians_df
            )

        median_aggs = [F.median(value).alias(name) for name, value in values.items()]
        return panel._gather(
            panel.regular.groupBy(*keys).agg(*median_aggs, *extra_aggs),
            aggregate_skewed,
        )

    def with_aggregates(
        self, aggregates: Mapping[str, Column], per: str | None = None
    ) -> Panel:
        """Add per-site aggregates to each reading. ``per`` adds ``"hour"`` or ``"date"`` as an extra grouping column."""
        panel, keys = self._grouped(per)
        window = Window.partitionBy(*keys)
        return panel._derive(
            panel.regular.withColumns(
                {name: value.over(window) for name, value in aggregates.items()}
            ),
            lambda rows: spread.join_group_summary(
                rows,
                rows.groupBy(*keys).agg(*alias_columns(aggregates)),
                keys,
                self._groups(per),
            ),
        )

    def with_median(self, name: str, value: Column, per: str | None = None) -> Panel:
        """Add the exact median of ``value`` to each reading, grouped as in :meth:`with_aggregates`."""
        panel, keys = self._grouped(per)
        max_groups = self._groups(per)

        def add_median_skewed(rows: DataFrame) -> DataFrame:
            medians_df = spread.medians(
                rows, keys, {name: value}, max_groups, self.census.largest_site_rows
            )
            return spread.join_group_summary(rows, medians_df, keys, max_groups)

        median = F.median(value).over(Window.partitionBy(*keys))
        return panel._derive(panel.regular.withColumn(name, median), add_median_skewed)

    def mark_latest(self, name: str, count: int, per: str | None = None) -> Panel:
        """Flag the latest ``count`` readings of each site, or of each site and ``"hour"`` or ``"date"``."""
        panel, keys = self._grouped(per)

        def flag_skewed(rows: DataFrame) -> DataFrame:
            with_start_df = spread.join_group_summary(
                rows, lookback_start_times(rows, keys, count), keys, self._groups(per)
            )
            return with_start_df.withColumn(name, F.expr("timestamp >= since")).drop(
                "since"
            )

        lead_timestamp = F.lead("timestamp", count).over(
            Window.partitionBy(*keys).orderBy("timestamp")
        )
        return panel._derive(
            panel.regular.withColumn(name, lead_timestamp.isNull()), flag_skewed
        )

    def latest(self, count: int) -> Panel:
        """Keep the latest ``count`` readings of each site. The result has no skewed sites."""
        with_lead_df = self.regular.withColumn(
            "_later", F.lead("timestamp", count).over(_site_time_window())
        )
        regular = with_lead_df.where("_later IS NULL").drop("_later")
        latest_df = self._gather(
            regular,
            lambda rows: top_n_per_key(rows, ["site_id"], F.desc("timestamp"), count),
        )
        stats = replace(
            self.census, largest_site_rows=count, crowded_sites=0, crowded=[]
        )
        return Panel(latest_df, None, stats, is_filtered=True)

    def up_to(self, flag_column: str, lookback: int) -> Panel:
        """Keep readings where ``flag_column`` is true, plus the ``lookback`` readings before each for model scoring.

        Skewed sites also keep every row after their first flagged reading, which avoids sorting their history.
        """

        def filter_skewed(rows: DataFrame) -> DataFrame:
            first_flagged_df = (
                rows.where(flag_column)
                .groupBy("site_id")
                .agg(F.min("timestamp").alias("_first"))
            )
            with_start_df = spread.join_group_summary(
                rows, first_flagged_df, ["site_id"], self._groups()
            )
            lookback_df = top_n_per_key(
                with_start_df.where("timestamp < _first"),
                ["site_id"],
                F.desc("timestamp"),
                lookback,
            )
            return (
                with_start_df.where("timestamp >= _first")
                .unionByName(lookback_df)
                .drop("_first")
            )

        def count_flagged_through(offset: int) -> Column:
            return F.count_if(flag_column).over(
                _site_time_window().rowsBetween(Window.unboundedPreceding, offset)
            )

        marked_df = self.regular.withColumn(
            "_needed", count_flagged_through(lookback) > count_flagged_through(-1)
        )
        return replace(
            self._derive(marked_df.where("_needed").drop("_needed"), filter_skewed),
            is_filtered=True,
        )

    def with_position(self) -> Panel:
        """Add ``position``, the zero-based row number within each site in timestamp order."""
        position = F.row_number().over(_site_time_window()).cast("bigint") - 1
        return self._derive(
            self.regular.withColumn("position", position), self._positioned
        )

    def with_running_count(self, name: str, condition: Column) -> Panel:
        """Add a per-site running count of readings that match ``condition``, including the current row."""
        running_window = _site_time_window().rowsBetween(Window.unboundedPreceding, 0)
        return self._derive(
            self.regular.withColumn(name, F.count_if(condition).over(running_window)),
            lambda rows: running_count(
                rows, "site_id", "timestamp", name, condition, groups=self._groups()
            ),
        )

    def with_earlier_totals(self, totals: Mapping[str, Column]) -> Panel:
        """Add ``date``, ``hour``, and cumulative sums by site and hour of day over all earlier dates."""
        keys = ["site_id", "hour", "date"]
        panel = self.with_columns(
            {name: _PERIOD_FUNCTIONS[name]() for name in keys[1:]}
        )
        date_window = Window.partitionBy("site_id", "hour").orderBy(F.unix_date("date"))
        prior_dates_window = date_window.rangeBetween(Window.unboundedPreceding, -1)

        def add_totals_skewed(rows: DataFrame) -> DataFrame:
            hourly_totals_df = rows.groupBy(*keys).agg(
                *(F.sum(value).alias(name) for name, value in totals.items())
            )
            cumulative_df = hourly_totals_df.withColumns(
                {name: F.sum(name).over(prior_dates_window) for name in totals}
            )
            return spread.join_group_summary(
                rows, cumulative_df, keys, 24 * self._groups("date")
            )

        cumulative_sums = {
            name: F.sum(value).over(prior_dates_window)
            for name, value in totals.items()
        }
        return panel._derive(
            panel.regular.withColumns(cumulative_sums), add_totals_skewed
        )

    def with_trailing(
        self, lookback: int, build_columns: Callable[[str], Mapping[str, Column]]
    ) -> Panel:
        """Add trailing window columns that depend on at most ``lookback`` preceding readings.

        ``build_columns`` receives a SQL window specification over a site's readings in timestamp order.
        """

        def add_trailing_skewed(rows: DataFrame) -> DataFrame:
            blocks_df = spread.split_overlapping_blocks(
                self._positioned(rows), lookback
            )
            windowed_df = blocks_df.withColumns(
                build_columns("PARTITION BY site_id, _block ORDER BY timestamp")
            )
            return windowed_df.where("NOT is_context").drop(
                "position", "_block", "is_context"
            )

        regular = self.regular.withColumns(
            build_columns("PARTITION BY site_id ORDER BY timestamp")
        )
        return self._derive(regular, add_trailing_skewed)

    def in_sequence(self, lookback: int) -> DataFrame:
        """Return the readings with ``position``, sorted within partitions for sequential processing.

        Each reading directly follows its ``lookback`` preceding readings, or all of them if there are fewer.
        Rows flagged ``is_context`` are copies that only provide lookback context.
        """

        def sort_skewed(rows: DataFrame) -> DataFrame:
            blocks_df = spread.split_overlapping_blocks(rows, lookback)
            return blocks_df.sortWithinPartitions(
                "site_id", "_block", "timestamp"
            ).drop("_block")

        numbered = self.with_position()
        regular = numbered.regular.sortWithinPartitions(*READING_KEY).withColumn(
            "is_context", F.lit(False)
        )
        return numbered._gather(regular, sort_skewed)

    def _derive(
        self, regular: DataFrame, skewed_func: Callable[[DataFrame], DataFrame]
    ) -> Panel:
        skewed_df = None if self.crowded is None else skewed_func(self.crowded)
        return replace(self, regular=regular, crowded=skewed_df, is_stored=False)

    def _gather(
        self, regular: DataFrame, skewed_func: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return (
            regular
            if self.crowded is None
            else regular.unionByName(skewed_func(self.crowded))
        )

    def _positioned(self, rows: DataFrame) -> DataFrame:
        return with_row_number(
            rows, "site_id", "timestamp", "position", groups=self._groups()
        )

    def _grouped(self, per: str | None) -> tuple[Panel, list[str]]:
        if per is None:
            return self, ["site_id"]
        if per == self.period and per in self.regular.columns:
            return self, ["site_id", per]
        return self.with_columns({per: _PERIOD_FUNCTIONS[per]()}), ["site_id", per]

    def _groups(self, per: str | None = None) -> int:
        """Return an upper bound on the number of groups across the skewed sites."""
        start, end = self.census.span
        days = (end - start).days + 2 if start else 0
        return self.census.crowded_sites * {None: 1, "hour": 24, "date": days}[per]


def _site_time_window() -> WindowSpec:
    return Window.partitionBy("site_id").orderBy("timestamp")


def row_version(telemetry: DataFrame) -> Column:
    """Return the deduplication tiebreaker: ``reading_id`` if that column exists, otherwise a hash of the row.

    Spark's hash functions skip nulls, so each column's null indicator is hashed too.
    """
    if "reading_id" in telemetry.columns:
        return F.col("reading_id")
    return F.xxhash64(
        *telemetry.columns, *(F.isnull(name) for name in telemetry.columns)
    )
