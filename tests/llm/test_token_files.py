import zlib
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    documents,
    generate_text,
)
from wattmend.errors import InvalidInput
from wattmend.llm import queries
from wattmend.llm.bpe import vocabulary_path
from wattmend.llm.token_encoder import TokenEncoder
from wattmend.llm.token_files import TokenFiles, write_token_files
from wattmend.sources import files


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder(vocabulary):
    return TokenEncoder(vocabulary.read_text(encoding="utf-8"), remembered_words=50)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text("  \n\t\xa0\x85\x1c\u2003\u3000'stl.1é©日😀", max_size=30),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(forgetful_encoder, ids_of, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts))
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("texts", [["End.\n\n", "Next"], ["a\n", "\n", "x"]])
def test_trailing_whitespace_is_encoded_independently_of_adjacent_texts(
    vocabulary, ids_of, texts
):
    ids, offsets = TokenEncoder(vocabulary.read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


def test_splitting_preserves_contractions_and_punctuation_runs(
    forgetful_encoder, ids_of
):
    rng = Random(4)
    fragments = [*"''.,-_$<|>  \n\n\t7sé… ", "ll", "re", "it", "They", "<|endoftext|>"]
    for _ in range(200):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 15))) for _ in range(100)
        ]
        ids, offsets = forgetful_encoder.encode(pa.array(texts))
        assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
            map(ids_of, texts)
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = vocabulary_path("word_bpe_49k.json").read_text(encoding="utf-8")
    text = "Hello  WORLD, it's été"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert TokenEncoder(tokenizer_json).encode(pa.array([text]))[0].tolist() == expected


def test_index_query_matches_reference_tokenizer_in_id_order(spark, tmp_path, ids_of):
    rng = Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000, "fr"),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(200)),
    ]
    permutation = rng.sample(range(len(texts)), len(texts))
    table = make_document_table(texts, ids=list(range(-5, len(texts) - 5))).take(
        permutation
    )
    rows = collect_sorted_by_id(
        queries.token_file_index(spark, write_data_dir(tmp_path, documents=table))
    )
    arrays = [np.array([*ids_of(text), 2], "<u4") for text in texts]
    expected = zip(
        accumulate(map(len, arrays), initial=0),
        map(len, arrays),
        map(zlib.crc32, arrays),
    )
    assert [tuple(row)[1:] for row in rows] == list(expected)


def test_reads_document_from_its_own_zstd_frame_with_shared_dictionary(
    spark, tmp_path, vocabulary, ids_of
):
    texts = [generate_text(Random(seed), 25) for seed in range(600)]
    token_files = write_token_files(
        documents(spark, texts), str(tmp_path), vocabulary, end_id=70_000, shards=3
    )
    entries = collect_sorted_by_id(token_files.index)
    generation_dir = tmp_path / token_files.manifest.generation
    arrays = [np.array([*ids_of(text), 70_000], "<u4") for text in texts]
    assert token_files.manifest.shards == 3
    assert [entry.start for entry in entries] == list(
        accumulate(map(len, arrays[:-1]), initial=0)
    )
    assert sum(entry.length for entry in entries) < 0.8 * sum(
        len(zstandard.compress(array)) for array in arrays
    )

    frame = (generation_dir / "frames" / entries[444].file).read_bytes()[
        entries[444].offset :
    ][: entries[444].length]
    zstd_dict = zstandard.ZstdCompressionDict(
        (generation_dir / "dictionary").read_bytes()
    )
    assert (
        zstandard.ZstdDecompressor(zstd_dict).decompress(frame) == arrays[444].tobytes()
    )
    selected_rows = collect_sorted_by_id(
        token_files.read(token_files.index.where("doc_id IN (3, 4, 9, 444)"))
    )
    assert [row.token_ids for row in selected_rows] == [
        arrays[doc_id].tolist() for doc_id in (3, 4, 9, 444)
    ]


def test_rejects_mismatched_dictionary(spark, tmp_path, vocabulary):
    token_files = write_token_files(
        documents(spark, ["text"]), str(tmp_path), vocabulary, end_id=2
    )
    files.write_bytes(spark, f"{token_files.home}/dictionary", b"made up for this test")
    with pytest.raises(InvalidInput, match="dictionary"):
        TokenFiles(spark, str(tmp_path))


def test_handles_null_and_duplicate_keys_and_empty_overwrite(
    spark, tmp_path, vocabulary, ids_of
):
    docs = documents(spark, ["b", "b", "a", None], ids=[1, 1, None, 7]).withColumn(
        "start", F.lit("mine")
    )
    rows = (
        write_token_files(docs, str(tmp_path / "a folder"), vocabulary, end_id=2)
        .read()
        .orderBy("start")
        .collect()
    )
    a, b = [*ids_of("a"), 2], [*ids_of("b"), 2]
    assert [tuple(row) for row in rows] == [
        (None, 0, a),
        (1, 2, b),
        (1, 4, b),
        (7, 6, [2]),
    ]
    assert (
        write_token_files(
            docs.limit(0), str(tmp_path / "a folder"), vocabulary, end_id=2
        )
        .read()
        .collect()
        == []
    )
