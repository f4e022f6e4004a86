"""Test that operators that number rows or write files are idempotent when tasks fail after emitting output."""

from random import Random

import pytest
from pyspark import TaskContext

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    generate_text,
)
from wattmend.llm import queries

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(Random(i % 20), 400 + i // 40) for i in range(80)),
]


def make_flaky_map_in_arrow(map_in_arrow, marker_dir):
    """Wrap ``mapInArrow`` so that each task's first attempt fails after processing all of its batches."""

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (marker_dir / f"death-{TaskContext.get().taskAttemptId()}").touch()
                raise OSError("this task is lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    return flaky_map_in_arrow


@pytest.mark.parametrize(
    "query",
    [queries.language_model_scores, queries.simhash_groups, queries.token_file_index],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, tmp_path, monkeypatch, query
):
    data_dir = write_data_dir(tmp_path, documents=make_document_table(TEXTS))
    df_class = type(spark.range(0))
    expected = collect_sorted_by_id(query(spark, data_dir))
    monkeypatch.setattr(
        df_class, "mapInArrow", make_flaky_map_in_arrow(df_class.mapInArrow, tmp_path)
    )
    assert collect_sorted_by_id(query(spark, data_dir)) == expected and len(
        expected
    ) == len(TEXTS)
    assert len(list(tmp_path.glob("death-*"))) >= 2
