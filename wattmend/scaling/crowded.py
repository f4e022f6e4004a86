"""Per-site operations for skewed sites, whose readings must stay distributed across many tasks.

Each function is equivalent to a window or aggregate partitioned by site, but avoids partitioning by site alone.
:class:`wattmend.panel.Panel` is their only caller.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.functions.values import alias_columns
from wattmend.scaling.joins import keep_newest, look_up
from wattmend.scaling.limits import max_group_rows, shuffle_partitions
from wattmend.scaling.quantiles import exact_quantiles
from wattmend.scaling.tasks import repartition_bounded, needs_more_partitions
from wattmend.schemas import READING_KEY
from wattmend.sources.scratch import stage

_BLOCK_ROWS = 8192


def deduplicate_readings(df: DataFrame, version_col: str, max_rows: int) -> DataFrame:
    """Keep the row with the highest ``version_col`` per site and timestamp, with the row count as ``delivered_rows``.

    With default partitioning, each task would hash a fixed fraction of all keys. Large inputs are instead repartitioned
    into tasks of bounded size, twice: duplicates are first collapsed within each input split, so that a meter with a
    stuck clock cannot overload a single task.
    """
    if not needs_more_partitions(df.sparkSession, max_rows):
        return keep_newest(
            df, READING_KEY, version_col, F.count("*").alias("delivered_rows")
        )
    keys = [*READING_KEY, "_split"]
    by_split = repartition_bounded(
        df.withColumn("_split", F.spark_partition_id()), keys, max_rows
    )
    partially_deduped = keep_newest(
        by_split, keys, version_col, F.count("*").alias("_copies")
    ).drop("_split")
    by_key = repartition_bounded(partially_deduped, READING_KEY, max_rows)
    return keep_newest(
        by_key, READING_KEY, version_col, F.sum("_copies").alias("delivered_rows")
    ).drop("_copies")


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], groups: int
) -> DataFrame:
    """Join each group's summary onto its rows. The summary is staged so that chained steps do not recompute it."""
    return look_up(
        df,
        stage(summary, "site-summary"),
        keys,
        table_rows=groups,
        spread_by="timestamp",
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    groups: int,
    group_rows: int,
) -> DataFrame:
    """Return one row per key with the exact median of each of ``values``, all computed in the same passes."""
    unpivoted = df.select(
        *keys,
        "timestamp",
        F.posexplode(F.array(*values.values())).alias("slot", "value"),
    )
    quantiles = exact_quantiles(
        unpivoted,
        [*keys, "slot"],
        0.5,
        groups=groups * len(values),
        group_rows=group_rows,
    )
    columns = {
        name: F.expr(f"max(IF(slot = {slot}, quantile, NULL))")
        for slot, name in enumerate(values)
    }
    return quantiles.groupBy(*keys).agg(*alias_columns(columns))


def split_overlapping_blocks(df: DataFrame, lookback: int) -> DataFrame:
    """Split each site into ``_block``s of consecutive readings, each prefixed with the preceding ``lookback`` rows.

    The overlapping rows are duplicates and have ``is_context`` set. ``df`` must have a ``position`` column.
    """
    spark = df.sparkSession
    block_size = max(min(_BLOCK_ROWS, max_group_rows(spark)), lookback)
    block_ids = F.expr(
        f"explode(sequence(position div {block_size}, (position + {lookback}) div {block_size}))"
    )
    by_block = df.withColumn("_block", block_ids).repartition(
        shuffle_partitions(spark), "site_id", "_block"
    )
    return by_block.withColumn(
        "is_context", F.expr(f"_block > position div {block_size}")
    )
