"""Row numbers and running counts for groups too large for one window partition.

Rows are range-partitioned across the cluster and counted within each range. Only the per-range totals
then pass through a window, to compute each range's offset. In both functions ``order_col`` must be unique
within each ``group_col`` value, and ``groups`` is an upper bound on the number of groups.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmend.functions.values import zero_if_null
from wattmend.scaling.joins import look_up
from wattmend.scaling.limits import shuffle_partitions
from wattmend.sources.scratch import stage


def with_row_number(
    df: DataFrame, group_col: str, order_col: str, output_col: str, *, groups: int
) -> DataFrame:
    """Add ``output_col`` with each row's zero-based position in its group."""
    partitioned = _range_partition(df, group_col, order_col)
    totals = partitioned.groupBy(group_col, "_range").agg(
        F.expr("count(*) AS _total"), F.expr("min(_serial) AS _first")
    )
    row_number = F.expr("_before + _serial - _first")
    return _with_range_offsets(partitioned, totals, group_col, groups).select(
        *df.columns, row_number.alias(output_col)
    )


def running_count(
    df: DataFrame,
    group_col: str,
    order_col: str,
    output_col: str,
    condition: Column,
    *,
    groups: int
) -> DataFrame:
    """Add ``output_col`` with the group's running count of rows matching ``condition``, including the current row."""
    partitioned = _range_partition(df, group_col, order_col)
    totals = partitioned.groupBy(group_col, "_range").agg(
        F.count_if(condition).alias("_total")
    )
    window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    count = F.col("_before") + F.count_if(condition).over(window)
    return _with_range_offsets(partitioned, totals, group_col, groups).select(
        *df.columns, count.alias(output_col)
    )


def _range_partition(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Range-partition and sort ``df``. Range bounds are sampled, so the result is staged to keep them stable."""
    sorted_df = df.repartitionByRange(group_col, order_col).sortWithinPartitions(
        group_col, order_col
    )
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return stage(sorted_df.withColumns(id_columns), "ranges")


def _with_range_offsets(
    partitioned: DataFrame, totals: DataFrame, group_col: str, groups: int
) -> DataFrame:
    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumn(
        "_before", zero_if_null(F.sum("_total").over(preceding_ranges))
    )
    max_offset_rows = groups + shuffle_partitions(partitioned.sparkSession)
    return look_up(
        partitioned,
        offsets,
        [group_col, "_range"],
        table_rows=max_offset_rows,
        spread_by="_serial",
    )
