import re
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    at,
    collect_column,
    make_df,
    hourly,
    make_reading,
    save,
)
from tests.comparison import assert_tables_equal, get_formatted_plan
from tests.odd_fleet import LONG_SITE_ID
from tests.sessions import create_session
from wattmend.errors import InvalidInput
from wattmend.schemas import TELEMETRY_SCHEMA
from wattmend.session import run_in_parallel
from wattmend.sources import files
from wattmend.sources.scratch import scratch_scope, get_scratch_root, stage
from wattmend.sources.store import TableStore
from wattmend.sources.telemetry import load_telemetry, write_telemetry

# Hours 140 to 159 include the hour skipped by the DST transition in Los Angeles.
ROWS = hourly("007", range(20), first_hour=140) + hourly("12", [1.0, None])


@pytest.mark.parametrize("unit", ["us", "ns"])
@pytest.mark.parametrize("zone", [None, "UTC"])
def test_timestamps_load_identically_across_units_and_time_zones(
    spark, tmp_path, unit, zone
):
    table = make_arrow_table(ROWS, TELEMETRY_SCHEMA)
    pq.write_table(
        table.set_column(0, "timestamp", table[0].cast(pa.timestamp(unit, zone))),
        tmp_path / "t.parquet",
    )
    assert_tables_equal(
        load_telemetry(
            create_session(spark, "crowded"), "t.parquet", str(tmp_path)
        ).toArrow(),
        table,
    )


def test_partitioned_dataset_preserves_numeric_looking_site_ids(spark, tmp_path):
    table = make_arrow_table(ROWS, TELEMETRY_SCHEMA)
    table_with_date = table.append_column("date", table["timestamp"].cast(pa.date32()))
    pq.write_to_dataset(table_with_date, tmp_path, partition_cols=["site_id", "date"])
    assert_tables_equal(load_telemetry(spark, str(tmp_path)).toArrow(), table)


def test_error_lists_all_missing_columns(spark, tmp_path):
    pq.write_table(
        make_arrow_table(ROWS).drop_columns(["solar_kw", "is_holiday"]),
        tmp_path / "t.parquet",
    )
    with pytest.raises(InvalidInput, match="solar_kw, is_holiday"):
        load_telemetry(spark, str(tmp_path / "t.parquet"))


def test_sorted_output_has_only_canonical_columns_and_finite_numbers(spark, tmp_path):
    rows = [
        make_reading("b", 0, float("inf")),
        make_reading("a", 1, float("nan")),
        make_reading("a", 0, -2.0),
    ]
    loaded_df = load_telemetry(spark, save(rows, tmp_path / "t.parquet"), sort=True)
    assert loaded_df.dtypes == list(TELEMETRY_SCHEMA.items())
    assert [row[:3] for row in loaded_df.collect()] == [
        (at(0), "a", -2.0),
        (at(1), "a", None),
        (at(0), "b", None),
    ]


def test_overwrite_round_trips_edge_case_site_ids(spark, tmp_path):
    rows = [
        make_reading(site, 0, 1.0)
        for site in ("", "a", "A", " a", "a/b=c%20", "工場", LONG_SITE_ID)
    ]
    output_path = str(tmp_path / "new" / "folder")
    write_telemetry(make_df(spark, ROWS), output_path, by_site=True)
    write_telemetry(make_df(spark, rows), output_path, by_site=True)
    assert_tables_equal(
        load_telemetry(spark, output_path).toArrow(),
        make_arrow_table(rows, TELEMETRY_SCHEMA),
    )


def test_site_and_period_filters_prune_partitions(spark, tmp_path):
    write_telemetry(make_df(spark, ROWS), str(tmp_path), by_site=True)
    filtered_df = load_telemetry(
        spark, str(tmp_path), sites=["007", "absent"], period=(at(143), at(145))
    )
    assert collect_column(filtered_df, "demand_kwh") == [3, 4, 5]
    [partition_filters] = re.findall(
        r"PartitionFilters: .*", get_formatted_plan(filtered_df)
    )
    assert all(
        fragment in partition_filters
        for fragment in ("site_folder", "007_", "2024-03-08", "2024-03-11")
    )


def test_scratch_root_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_empty_dataset_round_trips(spark, tmp_path):
    write_telemetry(make_df(spark, []), str(tmp_path / "empty"))
    assert load_telemetry(spark, str(tmp_path / "empty")).count() == 0


def test_staged_tables_are_written_under_scratch_root_and_deleted_on_scope_exit(spark):
    def stage_file():
        return stage(spark.range(1), "number").inputFiles()[0]

    with scratch_scope(spark):
        scoped_paths = [stage_file(), *run_in_parallel(spark, stage_file)]
    unscoped_path = stage_file()
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in (*scoped_paths, unscoped_path)
    )
    assert [files.exists(spark, path) for path in (*scoped_paths, unscoped_path)] == [
        False,
        False,
        True,
    ]


class TestTableStore:
    DAYS = [date(2024, 1, 1), date(2024, 1, 2)]

    @pytest.fixture
    def store(self, spark, tmp_path):
        store = TableStore(spark, str(tmp_path))
        counts_df = spark.sql(
            "SELECT * FROM VALUES (1, DATE '2024-01-01'), (10, DATE '2024-01-02') AS t(n, date)"
        )
        store.apply("load", lambda update: update.upsert("counts", counts_df, ["date"]))
        return store

    def add_one_on_the_first_day(self, update):
        update.upsert(
            "counts",
            update.before.read("counts", self.DAYS[:1]).selectExpr(
                "n + 1 AS n", "date"
            ),
            ["date"],
        )

    def test_apply_is_idempotent(self, store):
        store.apply("add", self.add_one_on_the_first_day)
        store.apply("add", self.add_one_on_the_first_day)
        assert collect_column(store.read("counts"), "n", "date") == [2, 10]

    @pytest.mark.parametrize("bytes_before_the_stop", [None, 0, 40, 10_000])
    def test_retry_after_interrupted_write_applies_exactly_once(
        self, store, monkeypatch, bytes_before_the_stop
    ):
        original_write = files.write_bytes

        def write_and_interrupt(spark, path, data):
            if bytes_before_the_stop is not None:
                original_write(spark, path, data[:bytes_before_the_stop])
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "write_bytes", write_and_interrupt)
            store.apply("add", self.add_one_on_the_first_day)
        store.apply("add", self.add_one_on_the_first_day)
        assert collect_column(store.read("counts"), "n", "date") == [2, 10]

    def test_revise_clears_date_partition_with_no_remaining_rows(self, store):
        counts_df = store.read("counts")
        store.apply(
            "drop",
            lambda update: update.revise(
                "counts", counts_df.where("n > 1"), ["date"], counts_df.drop("n")
            ),
        )
        assert collect_column(store.read("counts"), "n", "date") == [10]

    @pytest.mark.parametrize("size", [3, 20_000])
    def test_segments_are_compacted_and_directories_reused(
        self, spark, tmp_path, monkeypatch, size
    ):
        monkeypatch.setattr("wattmend.sources.store._SEGMENTS_PER_MERGE", 3)
        store = TableStore(spark, str(tmp_path))
        df = spark.range(size, numPartitions=1).selectExpr("id", "0L AS n")
        store.apply("load", lambda update: update.upsert("counts", df, ["id"]))
        store.apply(
            "drop",
            lambda update: update.revise("counts", df.limit(0), ["id"], spark.range(1)),
        )
        for batch_id in range(1, 13):
            batch_df = df.where("id = 1").selectExpr("id", f"{batch_id}L AS n")
            store.apply(
                "set",
                lambda update, batch_df=batch_df: update.upsert(
                    "counts", batch_df, ["id"]
                ),
                str(batch_id),
            )
        assert tuple(
            store.read("counts").selectExpr("count(*)", "min(id)", "sum(n)").first()
        ) == (size - 1, 1, 12)
        assert len(list((tmp_path / "counts").iterdir())) <= 8
