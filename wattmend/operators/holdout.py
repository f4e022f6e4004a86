"""Time-based train/test splits, and merging incremental updates into history."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.errors import InvalidInput
from wattmend.functions.clock import timestamp_literal
from wattmend.panel import Panel, row_version


@dataclass(frozen=True)
class TimeSplit:
    """A train/test split at a single fleet-wide ``cutoff``. Readings after the cutoff are held out."""

    readings: Panel
    cutoff: datetime

    @property
    def is_held_out(self) -> Column:
        return F.col("timestamp") > timestamp_literal(self.cutoff)

    @property
    def train(self) -> Panel:
        return self.readings.where(~self.is_held_out)

    @property
    def test(self) -> Panel:
        return self.readings.where(self.is_held_out)


def split_holdout(readings: Panel, holdout_hours: int = 24) -> TimeSplit:
    """Hold out the last ``holdout_hours`` of the fleet's time range. The train or test set may be empty."""
    max_ts = readings.span().last
    return TimeSplit(readings, max_ts and max_ts - timedelta(hours=holdout_hours))


def split_by_time(readings: Panel, holdout_hours: int = 24) -> TimeSplit:
    """Like :func:`split_holdout`, but raise ``InvalidInput`` if the train or test set would be empty."""
    min_ts, max_ts = readings.span()
    if min_ts is None:
        raise InvalidInput(["there are no readings to split"])
    cutoff = max_ts - timedelta(hours=holdout_hours)
    if not min_ts <= cutoff < max_ts:
        empty_split = "train on" if cutoff < min_ts else "test on"
        raise InvalidInput(
            [f"holding out {holdout_hours} hours leaves no readings to {empty_split}"]
        )
    return TimeSplit(readings, cutoff)


def union_with_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Union raw history and updates, adding ``is_update`` and a ``reading_id`` that gives updates precedence.

    ``Panel.of`` can then deduplicate within and across both inputs in a single pass.
    """

    def add_version_columns(df: DataFrame, is_update: bool) -> DataFrame:
        update_flag = F.lit(is_update).alias("is_update")
        return df.withColumns(
            {
                "reading_id": F.struct(update_flag, row_version(df).alias("id")),
                "is_update": update_flag,
            }
        )

    return add_version_columns(history, False).unionByName(
        add_version_columns(updates, True), allowMissingColumns=True
    )
