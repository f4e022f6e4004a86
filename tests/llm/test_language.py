import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    documents,
    generate_text,
)
from wattmend.llm import queries
from wattmend.llm.language import LanguageIdentifier
from wattmend.llm.viterbi import decode_best_paths, make_switch_penalty_step

LANGS = list(SYLLABLES) * 30
TEXTS = [generate_text(Random(seed), 40, lang) for seed, lang in enumerate(LANGS)]


@pytest.fixture(scope="module")
def identifier(spark):
    training_df = documents(
        spark, [*TEXTS, None, "unlabelled"], langs=[*LANGS, "en", None]
    )
    return LanguageIdentifier.fit(training_df, examples_per_language=15)


def test_viterbi_with_switch_penalty_matches_brute_force():
    rng = np.random.default_rng(19)
    offsets = np.array([0, 6, 6, 7, 12])

    def brute_force_best_path(scores: np.ndarray, penalty: float) -> tuple:
        paths = product(range(3), repeat=len(scores))
        return max(
            paths,
            key=lambda path: sum(map(np.take, scores, path))
            - penalty * np.count_nonzero(np.diff(path)),
        )

    for penalty in (0, 0.5, 1, 2, 9):
        emissions = rng.normal(size=(12, 3))
        expected = [
            label
            for start, stop in pairwise(offsets)
            for label in brute_force_best_path(emissions[start:stop], penalty)
        ]
        assert (
            decode_best_paths(
                emissions, offsets, make_switch_penalty_step(3, penalty)
            ).tolist()
            == expected
        )


def test_segments_mixed_language_text_but_ignores_single_loanword(spark, identifier):
    english = "😀 thing theron whble keit anding thein"
    german = "schung verkeit pfach lichein tzüge schkeitung verpfü"
    text = f"{english}. {german}: кость thing whon"
    [row] = identifier.identify(documents(spark, [text])).collect()
    spans = [(span.lang, text[span.start : span.end]) for span in row.lang_spans]
    assert spans == [
        ("en", english[2:]),
        ("de", german),
        ("ru", "кость"),
        ("en", "thing whon"),
    ]
    assert row.lang_pred == "de" and row.score == pytest.approx(46 / 91, abs=0.01)


def test_script_takes_precedence_over_spelling_and_letters_are_required(
    spark, identifier
):
    texts = [
        "ЖЁЩ",
        "日本語",
        None,
        "",
        "123 _ ½ 😀",
        "\u0301\u0301",
        generate_text(Random(1), 20) + " " + TEXTS[2] * 400,
    ]
    rows = collect_sorted_by_id(identifier.identify(documents(spark, texts)))
    assert [row.lang_pred for row in rows] == [
        "ru",
        "en",
        "und",
        "und",
        "und",
        "und",
        "fr",
    ]
    assert [round(row.score, 1) for row in rows] == [1, 0, 0, 0, 0, 0, 1]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(identifier.keep(documents(spark, texts)))
    ] == [0, 6]
    assert [
        row.doc_id for row in identifier.keep(documents(spark, texts), ["fr"]).collect()
    ] == [6]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, TEXTS[:2])
    rows = LanguageIdentifier.fit(docs).identify(docs).collect()
    assert [(row.lang_pred, row.score, row.lang_spans) for row in rows] == [
        ("und", 0, [])
    ] * 2


def test_query_does_not_train_on_held_out_labels(spark, tmp_path):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(len(TEXTS))
    ]
    labels = [
        "wrong" if is_held_out else lang for lang, is_held_out in zip(LANGS, held_out)
    ]
    data_dir = write_data_dir(
        tmp_path, documents=make_document_table(TEXTS, langs=labels)
    )
    rows = collect_sorted_by_id(queries.document_languages(spark, data_dir))
    assert [(row.held_out, row.lang_pred) for row in rows] == list(zip(held_out, LANGS))


def test_held_out_accuracy_on_standard_tables(spark, small_tables):
    predictions_df = queries.document_languages(spark, small_tables).where("held_out")
    eval_df = predictions_df.join(
        queries.table(spark, small_tables, "documents"), "doc_id"
    )
    accuracy, scores_in_range = eval_df.selectExpr(
        "avg(int(lang_pred = lang))", "every(score BETWEEN 0 AND 1)"
    ).first()
    assert accuracy > 0.97 and scores_in_range
