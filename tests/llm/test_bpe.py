from hashlib import sha256
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    documents,
    generate_text,
)
from wattmend.llm import queries
from wattmend.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    split_at_safe_boundaries,
    vocabulary_path,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(vocabulary_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text(" \n\t\xa0\x85\x1c\u3000'stlv.,1²é日の。😀", max_size=40), st.integers(1, 6)
)
def test_chunked_encoding_matches_full_text_encoding(library, text, chunk_size):
    chunks = list(split_at_safe_boundaries(text, chunk_size))
    assert [
        token for chunk in chunks for token in library.encode_ordinary(chunk)
    ] == library.encode_ordinary(text)


def test_query_matches_tiktoken_and_round_trips(spark, tmp_path, library):
    long_texts = [
        generate_text(Random(8), 60_000, "de"),
        "日本語の文。" * 20_000,
        "x" * 80_000,
        "a" + "\n" * 70_001 + "b",
    ]
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", *long_texts]
    rows = collect_sorted_by_id(
        queries.byte_pair_round_trip(
            spark, write_data_dir(tmp_path, documents=make_document_table(texts))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        expected_ids = library.encode_ordinary(text or "")
        assert (row.n_tokens, row.ids_sha256) == (
            len(expected_ids),
            sha256(" ".join(map(str, expected_ids)).encode()).hexdigest(),
        )
        assert row.decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_whitespace_run_that_would_overflow_tiktoken_round_trips(spark, codec):
    decoded_df = codec.decode(
        codec.encode(documents(spark, ["a" + "\n" * 1_200_001 + "b"]))
    )
    assert tuple(
        decoded_df.selectExpr("size(token_ids)", "string(decoded) = text").first()
    ) == (600_003, True)


def test_decode_returns_raw_bytes_or_null(spark, codec):
    token_id_lists = [
        [codec.ranks[b"\xc3"]],
        [],
        None,
        [1, None],
        [-5],
        [len(codec.ranks)],
    ]
    decoded_df = codec.decode(
        spark.createDataFrame(
            enumerate(token_id_lists), "doc_id long, token_ids array<int>"
        )
    )
    assert [row.decoded for row in collect_sorted_by_id(decoded_df)] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]
