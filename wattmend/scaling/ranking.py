"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 1024


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key. Each task limits a key to ``n`` rows before the shuffle.

    Spark only applies this window group limit up to a configured threshold. Above it, each key is salted and
    the limit is applied per salt bucket first.
    """

    def limit_per_group(input_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(order_by))
        return input_df.withColumn("_rank", rank).where(f"_rank <= {n}").drop("_rank")

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_share", F.pmod(F.xxhash64(*df.columns), _SALT_BUCKETS)),
            *keys,
            "_share",
        )
    return limit_per_group(df, *keys).drop("_share")


def lookback_start_times(readings: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the earliest timestamp among each key's latest ``n`` readings, as ``since``."""
    latest = top_n_per_key(
        readings.select(*keys, "timestamp"), keys, F.desc("timestamp"), n
    )
    return latest.groupBy(*keys).agg(F.min("timestamp").alias("since"))
