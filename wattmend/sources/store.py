"""Merge-on-read Parquet tables with atomic, idempotent incremental updates.

A table is a list of segments, which are deduplicated by key on read. Each transaction (a step) writes its changes
once, as new segments, and then commits the store's state, which lists all segments and the applied steps. Committed
segments are never modified, so an interrupted transaction has no effect and its retry starts from the same snapshot.

Segments are compacted once enough have accumulated. New segments reuse the folders of unreferenced ones.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmend.scaling.joins import keep_newest
from wattmend.scaling.limits import max_task_rows
from wattmend.scaling.sieve import BloomFilter, drop_superseded
from wattmend.session import disable_union_output_partitioning
from wattmend.sources import files
from wattmend.sources.scratch import scratch_scope
from wattmend.sources.tables import read_table, write_table

_SEGMENTS_PER_MERGE = 8
_STEP, _REMOVED = "_step", "_removed"


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct non-null values of ``date``. The result is small, with at most one per calendar day."""
    return [
        row.date
        for row in df.select("date").where("date IS NOT NULL").distinct().collect()
    ]


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read like :func:`read_table`, but return a store table's current rows rather than all of its segments."""
    df = read_table(spark, path)
    if not {"segment", _STEP, _REMOVED} <= set(df.columns):
        return df
    folder, table = posixpath.split(files.qualified(spark, path))
    return TableStore(spark, folder).read(table)


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata. The highest ``version`` per ``key`` is current. ``segments`` has sizes in bytes, oldest first."""

    schema: dict[str, Any]
    key: list[str]
    version: str
    segments: dict[str, int]


@dataclass(frozen=True)
class Snapshot:
    """A store's tables as of a given ``step``, and the last ``applied`` version of each source."""

    spark: SparkSession
    folder: str
    step: int
    applied: dict[str, str]
    tables: dict[str, _TableMetadata]

    def has(self, table: str) -> bool:
        return table in self.tables

    def read(
        self,
        table: str,
        dates: Sequence[date] | None = None,
        among: DataFrame | None = None,
        sieve: BloomFilter | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by ``dates``, the Bloom filter ``sieve`` and a semi join with ``among``.

        ``sieve`` and ``among`` must use only key columns. All filters apply before deduplication, so only the requested
        rows are shuffled. Avoid heavily duplicated rows in ``among``, as they can skew the join.
        """
        current = self._resolve(table, self.tables[table], dates, among, sieve)
        return current.where(f"NOT {_REMOVED}").drop(_STEP, _REMOVED)

    def versions(self, table: str, dates: Sequence[date] | None = None) -> DataFrame:
        """Return all stored rows, including superseded ones, of a table with a version column and no deletes."""
        return self._scan(table, self.tables[table], dates).drop(_STEP, _REMOVED)

    def together_with(self, table: str, df: DataFrame, among: DataFrame) -> DataFrame:
        """Union ``df`` with the rows of ``table`` that match ``among``, if the table exists."""
        return df.unionByName(self.read(table, among=among)) if self.has(table) else df

    def _scan(
        self, name: str, metadata: _TableMetadata, dates: Sequence[date] | None
    ) -> DataFrame:
        base_path = f"{self.folder}/{name}"
        schema = StructType.fromJson(metadata.schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(
            *(f"{base_path}/{segment}" for segment in metadata.segments)
        ).select(*schema.names)
        if dates is not None:
            df = df.where(
                F.col("date").isin([F.expr(f"DATE '{day}'") for day in dates])
            )
        return df

    def _resolve(
        self,
        name: str,
        metadata: _TableMetadata,
        dates: Sequence[date] | None = None,
        among: DataFrame | None = None,
        sieve: BloomFilter | None = None,
    ) -> DataFrame:
        df = self._scan(name, metadata, dates)
        if sieve is not None:
            df = sieve.passing(df)
        if among is not None:
            join_condition = F.expr(
                " AND ".join(f"{column} <=> _{column}" for column in among.columns)
            )
            df = df.join(
                among.toDF(*(f"_{column}" for column in among.columns)),
                join_condition,
                "left_semi",
            )
        if len(metadata.segments) == 1 and metadata.version == _STEP:
            return df
        # Rows rarely take less than a byte, so checking the size in bytes avoids a count() on small tables.
        is_large = (
            among is None
            and sieve is None
            and sum(metadata.segments.values()) > max_task_rows(self.spark)
        )
        return (drop_superseded if is_large else keep_newest)(
            df, metadata.key, metadata.version
        )


@dataclass(frozen=True)
class TableStore:
    """A single-writer store of tables in one folder. A table with a ``date`` column is partitioned by it."""

    spark: SparkSession
    folder: str

    def read(self, table: str, dates: Sequence[date] | None = None) -> DataFrame:
        """Read a table's current rows, optionally only for ``dates``. The result stays valid for two more commits."""
        return self._snapshots()[-1].read(table, dates)

    def apply(
        self, source: str, update_fn: Callable[[Transaction], object], version: str = ""
    ) -> None:
        """Run ``update_fn`` and commit its writes, unless ``version`` is the last applied version of ``source``."""
        snapshots = self._snapshots()
        if snapshots[-1].applied.get(source) == version:
            return
        disable_union_output_partitioning(self.spark)
        transaction = Transaction(snapshots)
        with scratch_scope(self.spark):
            update_fn(transaction)
        new_snapshot = transaction.after
        tables = {
            name: asdict(metadata) for name, metadata in new_snapshot.tables.items()
        }
        state = {
            "step": new_snapshot.step,
            "applied": new_snapshot.applied | {source: version},
            "tables": tables,
        }
        files.write_json(self.spark, self._state_file(new_snapshot.step), state)

    def _state_file(self, step: int) -> str:
        """Return the state file path for ``step``. Two files alternate, so one survives an interrupted write."""
        return f"{self.folder}/_state/{step % 2}.json"

    def _snapshots(self) -> list[Snapshot]:
        """Return the empty initial snapshot followed by the persisted snapshots, oldest first."""
        snapshots = [Snapshot(self.spark, self.folder, 0, {}, {})]
        for path in map(self._state_file, range(2)):
            if files.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    state = files.read_json(self.spark, path)
                    tables = {
                        name: _TableMetadata(**metadata)
                        for name, metadata in state["tables"].items()
                    }
                    snapshots.append(
                        Snapshot(
                            self.spark,
                            self.folder,
                            state["step"],
                            state["applied"],
                            tables,
                        )
                    )
        return sorted(snapshots, key=lambda snapshot: snapshot.step)


class Transaction:
    """One atomic update. ``before`` is the starting snapshot, and ``after`` includes the writes made so far."""

    def __init__(self, snapshots: Sequence[Snapshot]) -> None:
        self.before = snapshots[-1]
        self.after = replace(
            self.before, step=self.before.step + 1, tables=dict(self.before.tables)
        )
        self._in_use = [*snapshots, self.after]

    def put(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a whole table and return the written rows."""
        self.after.tables.pop(table, None)
        return self.upsert(table, df, [])

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        version: str = _STEP,
        *,
        removes: str = "false",
        rebalance: bool = True,
    ) -> DataFrame:
        """Upsert ``df`` by ``key`` without reading the existing rows, and return the written rows.

        With a ``version`` column, the highest version wins regardless of arrival order. Without one, keys in ``df``
        must be unique. A row matching the SQL condition ``removes`` is a tombstone that deletes its key.
        ``rebalance`` is passed to :func:`write_table`.
        """
        flagged = df.withColumn(_REMOVED, F.expr(removes))
        return self._append(table, flagged, key, version, rebalance).select(*df.columns)

    def revise(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        among: DataFrame,
        dates: Sequence[date] | None = None,
    ) -> None:
        """Replace the rows that :meth:`Snapshot.read` selects with ``df``, writing only the differences."""
        if not self.before.has(table):
            self.upsert(table, df, key)
            return
        values = F.struct(*(column for column in df.columns if column not in key))
        existing = self.before.read(table, dates, among).select(
            *key, values.alias("old")
        )
        combined = df.select(*key, values.alias("new")).unionByName(
            existing, allowMissingColumns=True
        )
        pairs = combined.groupBy(*key).agg(
            *(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
        )
        changes = pairs.where("new IS DISTINCT FROM old").selectExpr(
            *key, "new.*", f"new IS NULL AS {_REMOVED}"
        )
        self._append(table, changes.select(*df.columns, _REMOVED), key, _STEP)

    def _append(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        version: str,
        rebalance: bool = True,
    ) -> DataFrame:
        with_step = df.withColumn(_STEP, F.lit(self.after.step).cast("long"))
        segments = self.after.tables[name].segments if self.after.has(name) else {}
        written = self._write(
            name,
            _TableMetadata(with_step.schema.jsonValue(), list(key), version, segments),
            with_step,
            rebalance,
        )
        self._merge(name, self.after.tables[name])
        return written

    def _write(
        self, name: str, metadata: _TableMetadata, df: DataFrame, rebalance: bool = True
    ) -> DataFrame:
        """Write ``df`` as a new segment, and set the table's segments to those in ``metadata`` plus the new one."""
        referenced = {
            segment
            for state in self._in_use
            if state.has(name)
            for segment in state.tables[name].segments
        }
        segment = next(
            candidate
            for candidate in map("segment={}".format, count())
            if candidate not in referenced
        )
        path = f"{self.after.folder}/{name}/{segment}"
        partition_cols = [column for column in df.columns if column == "date"]
        written = write_table(df, path, *partition_cols, rebalance=rebalance)
        size_bytes = files.get_size_bytes(self.after.spark, path)
        self.after.tables[name] = replace(
            metadata, segments=metadata.segments | {segment: size_bytes}
        )
        return written

    def _merge(self, name: str, metadata: _TableMetadata) -> None:
        """Compact from the first segment no larger than all later ones combined, which limits write amplification."""
        segments = list(metadata.segments.items())
        sizes = list(metadata.segments.values())
        candidates = range(len(segments) - _SEGMENTS_PER_MERGE + 1)
        start = next(
            (index for index in candidates if sizes[index] <= sum(sizes[index + 1 :])),
            None,
        )
        if start is not None:
            merged = self.after._resolve(
                name, replace(metadata, segments=dict(segments[start:]))
            )
            compacted = merged if start else merged.where(f"NOT {_REMOVED}")
            self._write(
                name, replace(metadata, segments=dict(segments[:start])), compacted
            )
