"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pandas()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas, null counts and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_tables_equal(df.toArrow(), run_duckdb_query(sql, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted query plan, which lists each scan's pushed filters in full."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
