from random import Random

import numpy as np
import pyarrow as pa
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
from wattmend.llm.license_templates import LicenseTemplate, common_templates
from wattmend.llm.licenses import LicenseScanner, align_banded

TEMPLATES = common_templates()


def full_alignment_score(template: np.ndarray, words: np.ndarray) -> int:
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        match_score = 2 if template[i] == words[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def test_full_width_band_matches_full_alignment_score():
    rng = np.random.default_rng(16)
    for _ in range(200):
        template = rng.integers(4, size=12)
        words = rng.integers(4, size=16)
        alignment = align_banded(template, words, diagonal=2, band=16)
        assert alignment.score == full_alignment_score(template, words)
        assert alignment.score == full_alignment_score(
            template, words[alignment.first : alignment.stop]
        )


def test_winnowing_keeps_few_hashes_but_detects_every_17_char_substring():
    text = "".join(Random(17).choices("abcdefghijklmnop", k=2000))
    substrings = [text[start : start + 17] for start in range(len(text) - 16)]
    fingerprints, doc_indices, _ = LicenseScanner([]).fingerprints(
        pa.array([text, *substrings])
    )
    assert (doc_indices == 0).sum() < len(text) / 3
    assert len(set(doc_indices)) == 1 + len(substrings) and set(
        fingerprints[doc_indices > 0]
    ) == set(fingerprints[doc_indices == 0])


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"😀 {generate_text(Random(n), 30)}.\n{t.text.upper()}\n{generate_text(Random(n), 9)}"
        for n, t in enumerate(TEMPLATES)
    ]
    rows = collect_sorted_by_id(LicenseScanner(TEMPLATES).scan(documents(spark, texts)))
    for template, text, row in zip(TEMPLATES, texts, rows, strict=True):
        matches = [
            (match.license, match.coverage, text[match.start : match.end])
            for match in row.license_matches
        ]
        assert matches == [(template.license, 1.0, template.text.upper().rstrip("./"))]


def test_coverage_counts_unedited_template_words(spark):
    words = [f"word{i}" for i in range(100)]
    edited_words = [
        *words[2:30],
        *["inserted"] * 9,
        *words[30:60],
        "replaced",
        *words[61:80],
        *words[87:],
    ]
    texts = [
        " * ".join(edited_words),
        " ".join(words[:70]),
        " ".join(words[50:] + words[:50]),
    ]
    rows = collect_sorted_by_id(
        LicenseScanner([LicenseTemplate("own", " ".join(words))]).scan(
            documents(spark, texts)
        )
    )
    assert [list(map(tuple, row.license_matches)) for row in rows] == [
        [("own", 0.9, 0, len(texts[0]))],
        [],
        [],
    ]


def test_query_reports_all_matches_without_truncating_text(spark, tmp_path):
    filler = generate_text(Random(18), 200_000)
    cases = {
        f"{filler} Released under the MIT License.": (
            1,
            "MIT",
            1.0,
            f"MIT:{len(filler) + 1}:{len(filler) + 31}",
        ),
        "All rights reserved. " * 3: (3, "All-Rights-Reserved", 1.0),
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.": (
            2,
            "Apache-2.0,CC-BY-NC-4.0",
        ),
        "MIT says: released under the Frobnitz License.": (0, "", 0.0, ""),
        **dict.fromkeys(EDGE_CASE_TEXTS, (0, "", 0.0, "")),
    }
    rows = collect_sorted_by_id(
        queries.license_scan(
            spark, write_data_dir(tmp_path, documents=make_document_table(list(cases)))
        )
    )
    for expected, row in zip(cases.values(), rows, strict=True):
        assert tuple(row)[1:][: len(expected)] == expected


def test_rejects_template_too_short_to_detect():
    with pytest.raises(ValueError, match="17"):
        LicenseScanner([LicenseTemplate("short", "CC BY")])
