"""Check each query that has DuckDB reference SQL against it, on both the supplied and the edge-case tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests import odd_fleet
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.sessions import create_session
from wattmend import queries


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                name = attr_name.removesuffix("_SQL").lower()
                yield name, (getattr(module, name), sql)


QUERIES = dict(_discover_queries_with_sql())
_UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_QUERIES_WITH_LOOKUPS = (
    "routed_forecast",
    "repair_audit",
    "quarantine_records",
    "stream_repair",
    "stream_site_drift",
)


def _assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [node for node in _UNSCALABLE_PLAN_NODES if node in plan]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_tables, tmp_path_factory):
    """Run the selected comparisons concurrently, since on tables this small each mostly waits for Spark."""
    edge_case_dir = odd_fleet.write_tables(tmp_path_factory.mktemp("odd"))
    setups = {
        "supplied": (create_session(spark, "regular"), small_tables),
        "odd": (create_session(spark, "crowded"), edge_case_dir),
        "unbroadcast": (create_session(spark, "salted"), edge_case_dir),
    }

    def compare(name, tables):
        (query, sql), (session, data_dir) = QUERIES[name], setups[tables]
        result_df = query(session, data_dir)
        assert_matches_sql(result_df, sql, data_dir)
        _assert_scalable(result_df)

    def check_plan_and_write(writer, *args, original_write=DataFrameWriter.parquet):
        """Check the plan at write time, since jobs and streams only return scans of their stored output."""
        _assert_scalable(writer._df)
        original_write(writer, *args)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["supplied", "odd"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", _QUERIES_WITH_LOOKUPS)
@pytest.mark.parametrize("tables", ["unbroadcast"])
def test_query_matches_reference_sql_without_broadcast_joins(comparisons, name, tables):
    comparisons[name, tables].result()
