"""Shared contract for operators that add columns: all rows and unrelated columns are preserved, regardless of name."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from wattmend.llm.bpe import BytePairCodec, vocabulary_path
from wattmend.llm.columns import replace_spans
from wattmend.llm.decontamination import Decontaminator
from wattmend.llm.language import LanguageIdentifier
from wattmend.llm.license_templates import common_templates
from wattmend.llm.licenses import LicenseScanner
from wattmend.llm.pii import PiiTagger
from wattmend.llm.pii_examples import generate_training_examples
from wattmend.llm.queries import RANK_FILE
from wattmend.llm.simhash import SimHash

OPERATORS = {
    "token_ids": lambda spark: BytePairCodec.load(vocabulary_path(RANK_FILE)).encode,
    "n_words n_hit item_ids hit_spans": lambda spark: Decontaminator(
        spark.sql("SELECT 1 item_id, 'one' text")
    ).scan,
    "lang_pred score lang_spans": lambda spark: LanguageIdentifier.fit(
        documents(spark, ["a"], langs=["en"])
    ).identify,
    "license_matches": lambda spark: LicenseScanner(common_templates()).scan,
    "pii_spans": lambda spark: PiiTagger.fit(
        generate_training_examples(spark, count=50)
    ).find,
    "fingerprint": lambda spark: SimHash().with_fingerprints,
}


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_edge_case_rows_and_handles_column_name_collisions(spark, added):
    transform = OPERATORS[added](spark)
    output_columns = added.split()
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "one", "one"],
        ids=[*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    # Synthetic, deliberately corrupted text: these bytes are not valid UTF-8.
    docs = docs.withColumn(
        "text", F.expr("IF(doc_id = 5, CAST(X'61FF20C3' AS string), text)")
    )
    extra_columns = ["a.b", "input0", "start", "spans", "row"]
    colliding_df = docs.withColumns(
        dict.fromkeys([*extra_columns, *output_columns], F.lit("mine"))
    )

    result = transform(colliding_df)
    rows = result.collect()
    baseline_rows = transform(docs).collect()
    assert (
        result.columns == colliding_df.columns and len(rows) == len(EDGE_CASE_TEXTS) + 2
    )
    assert all(row[name] == "mine" for row in rows for name in extra_columns)
    assert [[row[name] for name in baseline_rows[0].asDict()] for row in rows] == [
        list(row) for row in baseline_rows
    ]
    assert rows[-1] == rows[-2]
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )

    empty_result = transform(colliding_df.where("doc_id < 0"))
    assert empty_result.schema == result.schema and empty_result.collect() == []


def test_overlapping_spans_use_first_mask(spark):
    spans = "array(struct(1, 3, '<a>'), struct(2, 5, '<b>'), struct(3, 4, '<c>'), struct(6, 7, ''))"
    spans_col = F.expr(
        f"CAST(IF(doc_id = 0, {spans}, array()) AS array<struct<start:int,end:int,mask:string>>)"
    )
    masked_df = replace_spans(
        documents(spark, ["é😀23456 7", None, "same"]), "text", spans_col
    )
    assert [row.text for row in masked_df.collect()] == ["é<a>5 7", None, "same"]
