from random import Random

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    generate_text,
)
from wattmend.llm.bpe import BytePairCodec, vocabulary_path
from wattmend.llm.queries import RANK_FILE

ADDED_COLUMNS = ["token_ids", "round_trips", "n_tokens"]
QUESTION = generate_text(Random(100), 14)
BENCHMARK = pa.table({"item_id": [1], "text": [QUESTION]})


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [
        (doc_id, generate_text(Random(doc_id), 60, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "fr"] * 5)
    ]
    clean_docs += [
        (20, generate_text(Random(20), 20_000), None),
        (None, generate_text(Random(21), 30), "en"),
    ]
    # The email address is synthetic.
    pii_doc = (30, f"{generate_text(Random(30), 40)} ann@example.org", "en")
    unknown_lang_docs = [
        (40, None, "en"),
        (41, "", None),
        (42, "123 456", "en"),
        (43, "日本語のテキスト", None),
    ]
    duplicate_docs = [
        clean_docs[0],
        (50, clean_docs[1][1], "de"),
        (51, clean_docs[15][1] + " onemore", "en"),
    ]
    contaminated_doc = (60, f"{generate_text(Random(60), 30)} {QUESTION.upper()}", "en")
    ids, texts, langs = map(
        list,
        zip(
            *clean_docs, pii_doc, *unknown_lang_docs, *duplicate_docs, contaminated_doc
        ),
    )
    table = make_document_table(texts, ids, langs)
    extra_cols = ["score", "fingerprint", "n_hit", "pii_spans"]
    for name in extra_cols:
        table = table.append_column(name, [["mine"] * len(table)])

    result = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, documents=table, benchmark=BENCHMARK)
    )
    assert result.columns == [*table.column_names, *ADDED_COLUMNS]
    rows = collect_sorted_by_id(
        BytePairCodec.load(vocabulary_path(RANK_FILE)).decode(result)
    )
    redacted_doc = (30, pii_doc[1].replace("ann@example.org", "[EMAIL]"), "en")
    assert [(row.doc_id, row.text, row.lang) for row in rows] == [
        clean_docs[-1],
        *clean_docs[:-1],
        redacted_doc,
    ]
    for row in rows:
        assert (row.decoded.decode(), row.n_chars, row.n_tokens) == (
            row.text,
            len(row.text),
            len(row.token_ids),
        )
        assert row.round_trips and all(row[name] == "mine" for name in extra_cols)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark,
        write_data_dir(
            tmp_path, documents=DOCUMENT_SCHEMA.empty_table(), benchmark=BENCHMARK
        ),
    )
    assert (
        result.columns == [*DOCUMENT_SCHEMA.names, *ADDED_COLUMNS]
        and result.collect() == []
    )
