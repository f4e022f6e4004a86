"""Read and write telemetry datasets in the canonical schema."""

import posixpath
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.errors import InvalidInput
from wattmend.functions.clock import timestamp_literal, reading_date
from wattmend.functions.values import finite_or_null
from wattmend.schemas import READING_KEY, MEASURES, TELEMETRY_SCHEMA
from wattmend.sources.store import read_dataset
from wattmend.sources.tables import write_table


def resolve_dataset_path(dataset: str, data_root: str | None = None) -> str:
    """Resolve ``dataset`` relative to ``data_root``. Absolute paths and URIs are returned unchanged."""
    if data_root is None or ":/" in dataset:
        return dataset
    return posixpath.join(data_root, dataset)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a full telemetry dataset, raising ``InvalidInput`` if any canonical column is missing."""
    df = read_dataset(spark, path)
    missing_columns = [name for name in TELEMETRY_SCHEMA if name not in df.columns]
    if missing_columns:
        raise InvalidInput([f"{path} lacks the columns {', '.join(missing_columns)}"])
    return df


def conform_to_schema(raw_df: DataFrame) -> DataFrame:
    """Cast any canonical columns to their declared types and replace non-finite measures with null."""
    conversions = {}
    for name, dtype in raw_df.dtypes:
        if name in MEASURES:
            conversions[name] = finite_or_null(name)
        elif TELEMETRY_SCHEMA.get(name, dtype) != dtype:
            conversions[name] = F.col(name).cast(TELEMETRY_SCHEMA[name])
    return raw_df.withColumns(conversions)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read and conform a telemetry dataset, retaining delivery metadata columns such as ``reading_id``."""
    return conform_to_schema(read_raw(spark, path))


def load_telemetry(
    spark: SparkSession,
    dataset: str,
    data_root: str | None = None,
    *,
    sites: Collection[str] | None = None,
    period: tuple[datetime, datetime] | None = None,
    sort: bool = False,
) -> DataFrame:
    """Load only the canonical columns of a dataset, ordered by site and timestamp if ``sort`` is set.

    ``sites`` and ``period`` filter the rows and enable partition pruning on partitioned datasets.
    """
    df = read_deliveries(spark, resolve_dataset_path(dataset, data_root))
    df = df if sites is None else filter_by_sites(df, sites)
    telemetry_df = (df if period is None else filter_by_time_range(df, *period)).select(
        *TELEMETRY_SCHEMA
    )
    return telemetry_df.orderBy(*READING_KEY) if sort else telemetry_df


def filter_by_sites(telemetry_df: DataFrame, sites: Collection[str]) -> DataFrame:
    """Filter to the given sites, pruning ``site_folder`` partitions if present."""
    df = telemetry_df.where(F.col("site_id").isin(list(sites)))
    if "site_folder" not in df.columns:
        return df
    return df.where(
        F.col("site_folder").isin([site_folder(F.lit(site)) for site in sites])
    )


def filter_by_time_range(
    telemetry_df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to the inclusive UTC range from ``start`` to ``end``. A ``date`` column may hold UTC or local dates."""
    df = telemetry_df.where(
        F.col("timestamp").between(timestamp_literal(start), timestamp_literal(end))
    )
    if ("date", "date") not in df.dtypes:
        return df
    return df.where(
        F.col("date").between(
            F.date_sub(timestamp_literal(start), 1),
            F.date_add(timestamp_literal(end), 1),
        )
    )


def site_folder(site_id: Column) -> Column:
    """Build a site's partition directory name from a readable prefix and a hash of the full ID.

    The raw ID is unsafe as a directory name: it may be empty, too long, or differ from another only by case.
    """
    prefix = F.substring(F.regexp_replace(site_id, "[^A-Za-z0-9-]", "_"), 1, 40)
    return F.concat_ws("_", prefix, F.hex(F.xxhash64(site_id)))


def write_telemetry(
    telemetry_df: DataFrame, path: str, *, by_site: bool = False
) -> None:
    """Overwrite the dataset at ``path``, partitioned by ``date`` and optionally by :func:`site_folder`."""
    partition_columns = {"date": reading_date()}
    if by_site:
        partition_columns["site_folder"] = site_folder(F.col("site_id"))
    canonical_df = telemetry_df.select(*TELEMETRY_SCHEMA)
    if write_table(
        canonical_df.withColumns(partition_columns), path, *partition_columns
    ).isEmpty():
        # An empty partitioned write produces no data files, so write unpartitioned to let readers infer the schema.
        write_table(canonical_df.limit(0), path)
