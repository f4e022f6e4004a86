"""Tests for sample files written directly by the tasks that generate the samples, using synthetic readings."""

from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.builders import hourly, make_panel
from tests.sessions import create_session
from tests.shuffles import create_large_table_session
from wattmend.operators.sequences import build_encoder_steps, expand_samples
from wattmend.sources import scratch


@pytest.mark.parametrize(
    ("layout", "reachable"), [("regular", True), ("crowded", True), ("regular", False)]
)
def test_windows_span_batches_but_not_sites_with_either_writer(
    spark, layout, reachable
):
    session = create_session(spark, layout)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    demands = {
        "a": [None if hour % 7 == 0 else hour / 3 for hour in range(300)],
        "b": [-0.1] * 30,
        "c": [1.0] * 60,
    }
    steps = build_encoder_steps(
        make_panel(
            session,
            [row for site, values in demands.items() for row in hourly(site, values)],
        )
    )
    with patch.object(
        scratch,
        "qualified",
        scratch.qualified if reachable else lambda *_: "unknown://folder",
    ):
        samples_df = expand_samples(steps)

    summary_cols = (
        "site_id",
        "timestamp",
        "encoder_length",
        "window_start_ts",
        "known_steps",
        "weighted_sum_kwh",
    )
    unexpanded_df = steps.rows.where("is_sample")
    assert sorted(samples_df.select(*summary_cols).collect()) == sorted(
        unexpanded_df.select(*summary_cols).collect()
    )
    for sample in samples_df.collect():
        expected = demands[sample.site_id][
            max(sample.time_idx - 48, 0) : sample.time_idx
        ]
        assert [step.demand_kwh for step in sample.steps] == expected
    writers = {
        pq.read_metadata(urlparse(file).path).created_by
        for file in samples_df.inputFiles()
    }
    assert {"arrow" in writer for writer in writers} == {reachable}


def test_retried_write_task_does_not_lose_or_duplicate_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost")

    df = spark.range(100, numPartitions=3)
    assert (
        sorted(
            scratch.stage_batches(
                df, fail_first_attempt, df.schema, "numbers"
            ).collect()
        )
        == df.collect()
    )


@pytest.mark.parametrize("hours", [0, 24])
def test_insufficient_history_yields_no_samples(spark, hours):
    assert (
        expand_samples(
            build_encoder_steps(make_panel(spark, hourly("a", [1.0] * hours)))
        ).collect()
        == []
    )


def test_large_stored_input_is_expanded_in_bounded_size_tasks(spark):
    rows = [
        row
        for site in range(70)
        for row in hourly(str(site), [100.0 * site + hour for hour in range(30)])
    ]
    samples_df = expand_samples(
        build_encoder_steps(
            make_panel(create_large_table_session(spark), rows).stored()
        )
    )
    actual = {
        (int(row.site_id), row.time_idx): [step.demand_kwh for step in row.steps]
        for row in samples_df.collect()
    }
    targets = [(site, hour) for site in range(70) for hour in range(24, 30)]
    assert actual == {
        (site, hour): list(range(100 * site, 100 * site + hour))
        for site, hour in targets
    }
    assert len(samples_df.inputFiles()) > 1
