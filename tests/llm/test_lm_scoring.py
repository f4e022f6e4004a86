import zlib
from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    documents,
    generate_text,
)
from wattmend.llm import queries
from wattmend.llm.automaton import DirichletSmoothing
from wattmend.llm.lm_scoring import NgramCounts, score_documents

END_TOKEN = None
RNG = Random(7)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(RNG, n_words) for n_words in (*range(1, 81), 9000)),
    *["a b a b a"] * 30,
]


class ReferenceNgramModel:
    """Recursive, dictionary-based reference implementation of the Dirichlet-smoothed n-gram model."""

    def __init__(self, texts: list, order: int) -> None:
        self.order, self.counts = order, Counter()
        for text in texts:
            for history, word in self.steps(text):
                self.counts.update(
                    (*history[start:], word) for start in range(len(history) + 1)
                )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.tokens = sum(self.words.values())

    def steps(self, text: str | None) -> list[tuple]:
        tokens = [END_TOKEN, *split_on_whitespace(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, history: tuple, word: str | None) -> float:
        if not history:
            return (self.counts[word,] + 1) / (self.tokens + len(self.words) + 1)
        prior = (
            DirichletSmoothing.strength
            + DirichletSmoothing.novelty * self.counts[history]
        )
        return (
            self.counts[*history, word] + prior * self.chance(history[1:], word)
        ) / (self.counts[history] + prior)

    def row(self, text: str | None) -> tuple:
        ngrams = self.steps(text)
        base_score = sum(log10(self.chance((), w)) for _, w in ngrams)
        score = sum(log10(self.chance(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in self.words for _, word in ngrams),
            self.tokens,
            base_score,
            score,
        )


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceNgramModel(TEXTS, 3)
    for history in [
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("unseen", "a"),
        ("a", "unseen"),
    ]:
        assert sum(
            model.chance(history, word) for word in [*model.words, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 1 << 20), (2, 3000), (4, 2000)])
def test_sharded_automaton_matches_reference_model(spark, order, block_bytes):
    docs = documents(spark, TEXTS).withColumns(
        dict.fromkeys(["score", "key", "block", "is_training"], F.lit("mine"))
    )
    rows = collect_sorted_by_id(
        score_documents(
            docs, F.col("doc_id") % 4 != 1, order=order, block_bytes=block_bytes
        )
    )
    model = ReferenceNgramModel(
        [text for doc_id, text in enumerate(TEXTS) if doc_id % 4 != 1], order
    )
    assert [tuple(row)[2:] for row in rows] == [
        pytest.approx(model.row(text), rel=1e-10) for text in TEXTS
    ]


@pytest.mark.parametrize(
    ("trusted", "learns_too"), [(TEXTS[::2], False), (TEXTS[1::2], True), ([], False)]
)
def test_saved_counts_score_another_corpus_regardless_of_sharding(
    spark, tmp_path, trusted, learns_too
):
    NgramCounts.of(documents(spark, trusted), order=4, block_bytes=7000).save(
        str(tmp_path)
    )
    options = {"earlier": NgramCounts.load(spark, str(tmp_path)), "block_bytes": 3000}
    rows = collect_sorted_by_id(
        score_documents(documents(spark, TEXTS), F.lit(learns_too), **options)
    )
    model = ReferenceNgramModel(trusted + TEXTS * learns_too, 3)
    assert [tuple(row)[2:] for row in rows] == [
        pytest.approx(model.row(text), rel=1e-10) for text in TEXTS
    ]
    with pytest.raises(ValueError, match="order 4"):
        score_documents(documents(spark, TEXTS), F.lit(learns_too), order=5, **options)


def test_query_trains_on_six_of_seven_folds(spark, tmp_path):
    rows = collect_sorted_by_id(
        queries.language_model_scores(
            spark, write_data_dir(tmp_path, documents=make_document_table(TEXTS))
        )
    )
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(TEXTS))
    ]
    model = ReferenceNgramModel(
        [text for text, is_held_out in zip(TEXTS, held_out) if not is_held_out], 3
    )
    assert [row.held_out for row in rows] == held_out
    assert [tuple(row)[2:] for row in rows] == [
        pytest.approx(model.row(text), rel=1e-10) for text in TEXTS
    ]


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_tables):
    held_out_df = queries.language_model_scores(spark, small_tables).where("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_handles_null_keys_duplicates_no_training_rows_and_empty_input(spark):
    docs = documents(spark, ["a b", "a b", None], ids=[None, None, 3])
    rows = collect_sorted_by_id(score_documents(docs, F.lit(None).cast("boolean")))
    assert [tuple(row) for row in rows] == [(None, False, 3, 0, 0, 0, 0)] * 2 + [
        (3, False, 1, 0, 0, 0, 0)
    ]
    assert score_documents(docs.limit(0), F.lit(True)).collect() == []
