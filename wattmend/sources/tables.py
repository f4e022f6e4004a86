"""General-purpose Parquet I/O for job inputs from any source and for job outputs."""

from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattmend.functions.clock import from_epoch_micros
from wattmend.session import run_in_parallel

_TIME_COLUMNS = (
    "timestamp",
    "received_at",
    "issued_at",
    "requested_at",
    "start_ts",
    "end_ts",
)
_TEXT_COLUMNS = ("site_id", "tariff_code", "source_dataset")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or partitioned folder, with every timestamp column as ``timestamp_ntz`` in UTC."""
    return normalize_timestamps(
        _preserve_string_partitions(_read_parquet(spark, path), path)
    )


def normalize_timestamps(frame: DataFrame) -> DataFrame:
    """Convert timezone-aware timestamps, and those read as integer nanoseconds, to ``timestamp_ntz`` in UTC."""
    conversions = {}
    for name, dtype in frame.dtypes:
        if dtype == "timestamp":
            conversions[name] = from_epoch_micros(F.unix_micros(name))
        elif dtype == "bigint" and name in _TIME_COLUMNS:
            conversions[name] = from_epoch_micros(
                F.expr(f"({name} - pmod({name}, 1000)) div 1000")
            )
    return frame.withColumns(conversions) if conversions else frame


def enable_nanos_as_long(spark: SparkSession) -> None:
    """Let Spark read the nanosecond timestamps that pandas writes as longs. It rejects them otherwise."""
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")


def compute_content_digest(frame: DataFrame) -> str:
    """Fingerprint a table by row count and sum of row hashes, independent of row order, file layout and file dates."""
    columns = sorted(frame.columns)
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    return "{} rows with hash sum {}".format(
        *frame.agg(F.count("*"), F.sum(row_hash)).first()
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "NANOS" not in str(error):
            raise
    enable_nanos_as_long(spark)
    return spark.read.parquet(path)


def _preserve_string_partitions(frame: DataFrame, path: str) -> DataFrame:
    """Reread with an explicit schema if partition type inference changed a string column, e.g. ``site_id=007`` to 7."""
    mistyped_cols = [
        name
        for name, dtype in frame.dtypes
        if name in _TEXT_COLUMNS and dtype != "string"
    ]
    sample_row = frame.select("_metadata.file_path").first() if mistyped_cols else None
    partition_cols = [
        name
        for name in mistyped_cols
        if sample_row and f"/{name}=" in sample_row.file_path
    ]
    if not partition_cols:
        return frame
    fields = [
        StructField(f.name, StringType()) if f.name in partition_cols else f
        for f in frame.schema
    ]
    return frame.sparkSession.read.schema(StructType(fields)).parquet(path)


def write_table(
    frame: DataFrame, path: str, *partition_by: str, rebalance: bool = True
) -> DataFrame:
    """Overwrite the table at ``path`` with ``frame`` and return a DataFrame that reads it back.

    ``rebalance`` shuffles by partition first, so that small partitions become one file and large ones several.
    """
    output = (
        frame.hint("rebalance", *partition_by) if partition_by and rebalance else frame
    )
    writer = output.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables in parallel under ``folder``, overwriting any existing versions."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, frame, f"{folder}/{name}")
        for name, frame in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(spark, *write_actions)))
