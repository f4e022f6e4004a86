"""Streaming file sources and a sink that applies their micro-batches to a table store exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattmend.schemas import DELIVERY_SCHEMA, to_ddl
from wattmend.sources.store import TableStore, Transaction
from wattmend.sources.tables import enable_nanos_as_long, normalize_timestamps
from wattmend.sources.telemetry import conform_to_schema

TIME_UNITS = ("us", "ns")

_MAX_FILE_ROWS = 4_000_000
_MIN_FILE_ROWS = 40_000


@dataclass(frozen=True)
class FileSource:
    """A landing directory for Parquet files, with a limit on the files read per micro-batch.

    ``time_unit`` is ``"ns"`` for nanosecond timestamps, as written by pandas, and ``"us"`` otherwise.
    """

    folder: str
    files_per_batch: int = 1000
    time_unit: str = "us"

    def __post_init__(self) -> None:
        if self.time_unit not in TIME_UNITS:
            raise ValueError(
                f"time_unit must be one of {TIME_UNITS}, not {self.time_unit!r}"
            )

    def read(self, spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
        """Read the directory as a streaming DataFrame with the given ``schema``."""
        if self.time_unit == "ns":
            enable_nanos_as_long(spark)
            schema = {
                name: "bigint" if dtype == "timestamp_ntz" else dtype
                for name, dtype in schema.items()
            }
        reader = spark.readStream.schema(to_ddl(schema)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return normalize_timestamps(reader.parquet(self.folder))

    def deliveries(self, spark: SparkSession) -> DataFrame:
        """Stream conformed telemetry. A null ordering column (``reading_id`` or ``received_at``) fails the query."""
        required_columns = {
            name: F.coalesce(
                name, F.raise_error(f"a row in {self.folder} has no {name}")
            )
            for name in ("reading_id", "received_at")
        }
        return conform_to_schema(self.read(spark, DELIVERY_SCHEMA)).withColumns(
            required_columns
        )

    @classmethod
    def replay(
        cls, df: DataFrame, folder: str, order_by: str, num_batches: int = 3
    ) -> FileSource:
        """Write all rows of a stored table unchanged as a backfill source of about ``num_batches`` micro-batches.

        Spark streams the oldest files first, so writing the ranges sequentially orders them without a shuffle.
        """
        order_col = F.col(order_by)
        fractions = [i / num_batches for i in range(1, num_batches + 1)]
        row_count, quantiles = df.select(
            F.count("*"),
            F.percentile_approx(order_col, fractions, 100).cast("array<string>"),
        ).first()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        rows_per_batch = max(math.ceil(row_count / num_batches), 1)
        rows_per_file = min(
            max(math.ceil(rows_per_batch / parallelism), _MIN_FILE_ROWS),
            rows_per_batch,
            _MAX_FILE_ROWS,
        )

        bounds = [
            F.lit(end).cast(df.schema[order_by].dataType)
            for end in dict.fromkeys(quantiles or [None])
        ]
        range_filters = [order_col.isNull() | (order_col <= bounds[0])]
        range_filters += [
            (order_col > start) & (order_col <= end)
            for start, end in pairwise(bounds[:-1])
        ]
        range_filters += [order_col > bounds[max(len(bounds) - 2, 0)]]
        for i, range_filter in enumerate(range_filters):
            writer = df.where(range_filter).write.mode("append" if i else "error")
            writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        file_count = len(
            df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles()
        )
        return cls(folder, math.ceil(file_count / num_batches))


def start_store_query(
    stream_df: DataFrame,
    store_dir: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of ``stream_df`` to the store in one atomic transaction.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it stops after processing
    all available data. The checkpoint lives inside the store, so a restart resumes in sync with the tables.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # A new checkpoint resets batch IDs but also changes the query ID, so including it avoids skipping new batches.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        TableStore(spark, store_dir).apply(
            "stream",
            lambda txn: process_batch(txn, batch_df),
            f"{batch_id} of {query_id}",
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{store_dir}/_checkpoint"
    )
    return writer.trigger(**trigger).start()
