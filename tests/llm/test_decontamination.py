import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    documents,
    lower_ascii,
)
from wattmend.errors import InvalidInput
from wattmend.llm import decontamination, queries
from wattmend.llm.decontamination import Decontaminator, BenchmarkWindowIndex

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_overlap(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item, length = split_words(item), min(window_size, len(split_words(item)))
        windows = {
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if item
        }
        for start in range(len(words)):
            if words[start : start + length] in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def generate_noisy_text(rng: Random, n_words: int) -> str:
    return "".join(
        rng.choice(["a", "B", "é", "É", "c1"]) + rng.choice([" ", "_", ",\n"])
        for _ in range(n_words)
    )


@pytest.mark.parametrize("limit", [1 << 20, 200])
def test_scan_matches_brute_force_across_broadcast_limits(spark, limit):
    rng = Random(11)
    items = [
        (item_id, generate_noisy_text(rng, rng.randint(3, 9))) for item_id in range(20)
    ]
    items += [items[0], (2, "two words"), (None, "one"), (30, None), (31, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_noisy_text(rng, rng.randint(0, 40)) for _ in range(100)),
        generate_noisy_text(rng, 3000),
    ]
    scanned_df = Decontaminator(
        spark.createDataFrame(items, BENCHMARK_SCHEMA), 5, limit
    ).scan(documents(spark, texts))
    for text, row in zip(texts, collect_sorted_by_id(scanned_df), strict=True):
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_overlap(
            text, items, 5
        )
        words = split_words(text)
        assert all(
            split_words(text[s.start : s.end]) == words[s.first_word : s.end_word]
            for s in row.hit_spans
        )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(decontamination, "scrambled", np.copy)
    index = BenchmarkWindowIndex(pa.table({"item_id": ["1"], "text": ["a b c"]}), 10)
    [matches] = index(pa.array(["c b a", "b b b", "a b", "c", "a b c"]))
    assert matches.field("item_ids").to_pylist() == [[], [], [], [], ["1"]]


def test_removes_contaminated_spans_or_documents(spark):
    decontaminator = Decontaminator(
        spark.createDataFrame([(1, "What is the capital of Peru?")], BENCHMARK_SCHEMA),
        window_words=4,
    )
    docs = documents(
        spark,
        [
            "Été quiz: WHAT is the... capital of Chile? The capital of Peru.",
            "the capital of",
            None,
        ],
    )
    masked_rows = collect_sorted_by_id(decontaminator.remove_spans(docs, "#"))
    assert [row.text for row in masked_rows] == [
        "Été quiz: # Chile? #.",
        "the capital of",
        None,
    ]
    assert (
        collect_sorted_by_id(decontaminator.drop_documents(docs))
        == collect_sorted_by_id(docs)[1:]
    )
    assert collect_sorted_by_id(
        Decontaminator(decontaminator.benchmark.limit(0)).drop_documents(docs)
    ) == collect_sorted_by_id(docs)
    with pytest.raises(InvalidInput, match="max_broadcast_bytes"):
        Decontaminator(decontaminator.benchmark, max_broadcast_bytes=5).scan(docs)


def test_query_matches_sql(spark, small_tables, tmp_path):
    rng = Random(12)
    items = [
        generate_noisy_text(rng, n_words)
        for n_words in (0, 1, 9, 10, 11, 30, 4, 4, 4, 4, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"x {item} y" for item in items),
        "filler " * 20_000 + items[5],
    ]
    benchmark = pa.table({"item_id": range(len(items)), "text": items})
    for data_dir in (
        small_tables,
        write_data_dir(
            tmp_path, documents=make_document_table(texts), benchmark=benchmark
        ),
    ):
        assert_matches_sql(
            queries.benchmark_overlap(spark, data_dir),
            queries.BENCHMARK_OVERLAP_SQL,
            data_dir,
        )


def test_item_over_broadcast_limit_is_split_without_losing_windows(spark):
    words = [f"Wé{i}" for i in range(150)]
    items = [
        (1, (" ," * 20).join(words)),
        (2, "short" + "!" * 4000 + "item"),
        (3, "?" * 4000),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    windows = [" ".join(words[start : start + 10]) for start in range(150)]
    docs = documents(spark, [*windows, " ".join(words), "a short item"])
    rows = collect_sorted_by_id(
        Decontaminator(benchmark, max_broadcast_bytes=3000).scan(docs)
    )
    assert [row.n_hit for row in rows] == [10] * 141 + [0] * 9 + [150, 2]
    assert rows == collect_sorted_by_id(Decontaminator(benchmark).scan(docs))
