"""Helpers for counting the rows shuffled by a job's query plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wattmend.scaling.limits import TASK_ROWS_SETTING

_SHUFFLE_STATS_PATTERN = re.compile(
    r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
)
_BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}
# A row with one numeric column takes 16 bytes, and a row with two takes 24.
_HASH_ROW_BYTES = 20


def create_large_table_session(spark: SparkSession) -> SparkSession:
    """Create a session where a few thousand rows need more than one task per core and auto-broadcast is disabled."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 2000 // spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and count its shuffled rows, to three significant digits. Hash-only shuffles are excluded."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    shuffles = [
        (float(size) * _BYTES_PER_UNIT[unit], float(rows))
        for size, unit, rows in _SHUFFLE_STATS_PATTERN.findall(plan)
    ]
    return sum(rows for size, rows in shuffles if size > _HASH_ROW_BYTES * rows)


@contextmanager
def shuffles_of_writes() -> Iterator[list[float]]:
    """Yield a list that records :func:`count_shuffled_rows` for each Parquet write inside the ``with`` block."""
    counts = []

    def count_and_write(writer, *args, original_write=DataFrameWriter.parquet):
        counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield counts
