"""Store training data as blocks of NumPy arrays and compute distributed sums over them.

Iterative training scans the data many times. The rows are packed once into a materialized table with
one row per block, so each pass adds little overhead to the computation. Passes keep no state on the
executors, so a retried task simply rereads its blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.scaling.limits import summary_partitions
from wattmend.sources.scratch import new_scratch_path

Arrays = Sequence[np.ndarray]
Batches = Iterator[pa.RecordBatch]

_SCHEMA = "block array<struct<dtype: string, shape: array<int>, data: binary>>"
_ARROW_TYPE = pa.list_(
    pa.struct(
        {"dtype": pa.string(), "shape": pa.list_(pa.int32()), "data": pa.binary()}
    )
)
_MIN_TASK_ROWS = 25_000
_MAX_TASK_ROWS = 4_000_000
_FAN_IN = 32
# Spark loads a whole row group of these large values at once, so limit each row group to a few blocks.
_LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}


def repartition_sites(sites: DataFrame) -> DataFrame:
    """Deterministically repartition small but compute-heavy rows, one per site, across all cores.

    Spark would otherwise coalesce them into a few tasks based on size, and it may optimize away a repartition on
    the column they were grouped by. Rows are sorted because order can change the last bit of a matrix product.
    """
    return sites.repartition(
        summary_partitions(sites.sparkSession), F.xxhash64("site_id")
    ).sortWithinPartitions("site_id")


def to_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric columns to a matrix with one row per column. Nulls become NaN."""
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns],
        dtype=np.float64,
    )


def list_column_to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Convert a column of numeric lists of length ``width`` to a matrix with one row per list index."""
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
        .T.astype(np.float64, order="C")
    )


def to_list_column(values: np.ndarray) -> pa.Array:
    """Convert an array with two or more dimensions to a column of (nested) lists."""
    column = pa.array(values.ravel(), pa.float64())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column


def _encode_blocks(blocks: Iterable[Arrays]) -> Iterator[pa.RecordBatch]:
    def encode_array(array: np.ndarray) -> dict[str, object]:
        return {
            "dtype": array.dtype.str,
            "shape": array.shape,
            "data": pa.compress(array.tobytes(), asbytes=True),
        }

    for arrays in blocks:
        yield pa.record_batch(
            [pa.array([list(map(encode_array, arrays))], _ARROW_TYPE)], names=["block"]
        )


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    def decode_array(dtype: str, shape: list[int], data: bytes) -> np.ndarray:
        num_bytes = np.dtype(dtype).itemsize * math.prod(shape)
        return np.frombuffer(pa.decompress(data, num_bytes), dtype).reshape(shape)

    for batch in batches:
        for block in batch["block"]:
            yield [decode_array(**encoded) for encoded in block.as_py()]


def add_up(terms: Iterable[Arrays]) -> Arrays:
    """Sum lists of arrays element-wise. Empty lists are skipped."""
    total: Arrays = []
    for arrays in filter(len, terms):
        total = total or [np.zeros_like(array) for array in arrays]
        for acc, array in zip(total, arrays, strict=True):
            acc += array
    return total


def _map_partitions_to_blocks(
    df: DataFrame, partition_fn: Callable[[Batches], Iterable[Arrays]]
) -> DataFrame:
    return df.mapInArrow(lambda batches: _encode_blocks(partition_fn(batches)), _SCHEMA)


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], Arrays]
) -> Arrays:
    """Apply ``partition_fn`` to each partition of a materialized table and sum the results.

    Partial sums are combined by tree aggregation, so only a few are collected to the driver.
    """
    partials_df = _map_partitions_to_blocks(df, lambda batches: [partition_fn(batches)])
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partials_df = _map_partitions_to_blocks(
            partials_df.repartition(num_partitions),
            lambda batches: [add_up(_decode_blocks(batches))],
        )
    return add_up(_decode_blocks(partials_df.toArrow().to_batches()))


def _compute_task_count(rows: int, cores: int) -> int:
    """Return the task count. Above ``cores`` it is a multiple of it, since each pass waits for its last task."""
    return max(min(cores, rows // _MIN_TASK_ROWS), 1) * max(
        math.ceil(rows / (_MAX_TASK_ROWS * cores)), 1
    )


def _create_whole_file_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to read one file per task, without splitting or coalescing by size."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    for name in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        session.conf.set(name, "1t")
    return session


@dataclass(frozen=True)
class BlockTable:
    """A materialized table with one block of arrays per row."""

    table: DataFrame

    @classmethod
    def pack(
        cls, df: DataFrame, to_blocks: Callable[[Batches], Iterable[Arrays]], rows: int
    ) -> BlockTable:
        """Pack ``df``, which has at most ``rows`` rows, into blocks distributed evenly across tasks."""
        num_files = _compute_task_count(
            rows, df.sparkSession.sparkContext.defaultParallelism
        )
        return cls._store(
            _map_partitions_to_blocks(df, to_blocks).repartition(num_files),
            _create_whole_file_session(df.sparkSession),
        )

    @classmethod
    def by_shard(
        cls,
        df: DataFrame,
        to_blocks: Callable[[pa.Table], Iterable[Arrays]],
        shards: int,
    ) -> BlockTable:
        """Pack rows into blocks grouped by ``shard``, an id below ``shards``. Each shard must fit in task memory."""

        def pack_shard(rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _encode_blocks(to_blocks(rows)), pa.schema({"block": _ARROW_TYPE})
            )

        return cls._store(
            df.repartitionById(shards, "shard")
            .groupBy("shard")
            .applyInArrow(pack_shard, _SCHEMA)
        )

    @classmethod
    def _store(
        cls, blocks: DataFrame, read_session: SparkSession | None = None
    ) -> BlockTable:
        path = new_scratch_path(blocks.sparkSession, "blocks")
        blocks.write.options(**_LARGE_VALUE_PARQUET_OPTIONS).parquet(path)
        return cls(
            (read_session or blocks.sparkSession).read.schema(_SCHEMA).parquet(path)
        )

    def rewrite(self, transform: Callable[[Arrays], Arrays]) -> BlockTable:
        """Apply ``transform`` to every block and materialize the result as a new table."""
        return self._store(
            _map_partitions_to_blocks(
                self.table, lambda batches: map(transform, _decode_blocks(batches))
            )
        )

    def to_column(
        self, name: str, values: Callable[[Iterator[Arrays]], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Apply ``values`` to each partition's blocks and return the results as a single-column DataFrame."""

        def unpack(batches: Batches) -> Batches:
            return (
                pa.record_batch({name: array})
                for array in values(_decode_blocks(batches))
            )

        return self.table.mapInArrow(unpack, f"{name} double")

    def total(self, partition_fn: Callable[[Iterator[Arrays]], Arrays]) -> Arrays:
        """Apply ``partition_fn`` to each partition's blocks and sum the results."""
        return sum_over_partitions(
            self.table, lambda batches: partition_fn(_decode_blocks(batches))
        )
