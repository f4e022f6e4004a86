"""Tests for PII detection and redaction. All personal data and secrets here are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    documents,
    generate_text,
)
from wattmend.llm import queries
from wattmend.llm.crf import ChainCrf
from wattmend.llm.pii import PiiTagger
from wattmend.llm.pii_examples import generate_training_examples


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def find_reference_spans(text: str | None) -> list[str]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return PiiTagger.fit(generate_training_examples(spark))


def test_query_spans_match_reference_patterns(spark, tmp_path):
    rng = Random(2)
    fragments = [
        "a",
        "@",
        ".",
        "+",
        "-",
        " ",
        "é",
        "_",
        "1",
        "25",
        "007",
        "300",
        "b.cc",
        "x@y.z",
        "1.2.3.4",
        "(0)",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
        "000000000000",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "+4111111111111111@1.2.3.4",
    ]
    rows = collect_sorted_by_id(
        queries.personal_data(
            spark, write_data_dir(tmp_path, documents=make_document_table(texts))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        expected_spans = find_reference_spans(text)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        ), text
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PATTERNS
        ] == expected_spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )


def test_tagger_precision_and_recall_on_held_out_sentences(spark, tagger):
    rows = tagger.find(generate_training_examples(spark, count=1000, seed=99)).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted = {
        (i, *span[:3])
        for i, row in enumerate(rows)
        for span in row.pii_spans
        if span.learned
    }
    relabelled_as_account = {
        (i, "account", *span[1:3])
        for i, row in enumerate(rows)
        for span in row.pii_spans
    }
    assert len(expected & predicted) > 0.9 * len(predicted) and len(
        expected & (predicted | relabelled_as_account)
    ) > 0.9 * len(expected)


def test_redact_masks_regex_and_model_spans_and_preserves_clean_text(spark, tagger):
    redactions = {
        "Ask Dr. Maren Holt or ann@example.org today.": "Ask Dr. [PERSON] or [EMAIL] today.",
        "😀 she lives at 221 Walnut Street and her SSN is 078-05-1120": (
            "😀 she lives at [ADDRESS] and her SSN is [NATIONAL_ID]"
        ),
        f'so token = "{"9f3a" * 10}" at 10.0.0.1': 'so token = "[SECRET]" at [IP]',
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(3), 5000),
        generate_text(Random(4), 300).title(),
        "Er " * 200,
    ]
    clean_texts += [
        "Licensed under the Apache License, Version 2.0.",
        "On 2024-03-15 at 12:30:00 it cost $1,299.00.",
    ]
    rows = collect_sorted_by_id(
        tagger.redact(documents(spark, [*redactions, *clean_texts]))
    )
    assert [row.text for row in rows] == [*redactions.values(), *clean_texts]


def test_detects_pii_after_long_repetitive_prefix_in_linear_time(spark, tagger):
    prefixes = [
        "a" * 300_000,
        "7" * 300_000,
        "1." * 100_000 + "0" * 5000 + "9",
        "+1" + " " * 300_000,
        "word " * 200_000,
    ]
    rows = collect_sorted_by_id(
        tagger.find(
            documents(
                spark, [f"{prefix} x ann@example.org 10.0.0.1" for prefix in prefixes]
            )
        )
    )
    for prefix, row in zip(prefixes, rows, strict=True):
        assert [span[:2] for span in row.pii_spans[-2:]] == [
            ("email", len(prefix) + 3),
            ("ip", len(prefix) + 19),
        ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("Dear Ann", [None, ("person", None, 8)])]]
)
def test_finds_only_regex_spans_without_valid_training_examples(spark, rows):
    examples_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind:string,start:int,end:int>>"
    )
    [row] = (
        PiiTagger.fit(examples_df)
        .find(documents(spark, ["Dear Ann Lee, a@b.cc"]))
        .collect()
    )
    assert [tuple(span) for span in row.pii_spans] == [("email", 14, 20, False)]


def score_all_paths(model: ChainCrf, features: np.ndarray) -> dict[tuple, float]:
    emissions = model.weights[features].sum(axis=0)
    transitions = model.transitions
    return {
        path: emissions[np.arange(len(path)), path].sum()
        + sum(transitions[pair] for pair in pairwise([0, *path, 0]))
        for path in product(range(3), repeat=features.shape[1])
    }


def test_crf_decode_matches_brute_force():
    rng = np.random.default_rng(5)
    offsets = np.array([0, 5, 6, 10, 15])
    for bias in np.linspace(0, 2, 30):
        model = ChainCrf(
            rng.normal(size=(12, 3)) + [bias, 0, 0], rng.normal(size=(3, 3))
        )
        features = rng.integers(12, size=(2, 15))
        scores = (
            score_all_paths(model, features[:, start:stop])
            for start, stop in pairwise(offsets)
        )
        assert model.decode(features, offsets).tolist() == [
            label for s in scores for label in max(s, key=s.get)
        ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    offsets = np.array([0, 3, 7])
    model = ChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(4, size=(2, 7))
    labels = rng.integers(3, size=7)

    def compute_loss() -> float:
        sequences = [
            (score_all_paths(model, features[:, a:b]), tuple(labels[a:b]))
            for a, b in pairwise(offsets)
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[true_path]
            for scores, true_path in sequences
        )

    gradients = model.gradients(features, labels, offsets[:-1], np.diff(offsets))
    base_loss = compute_loss()
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6
