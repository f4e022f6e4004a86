from dataclasses import replace
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from wattmend.errors import InvalidInput
from wattmend.llm.language import LanguageIdentifier
from wattmend.llm.model_files import (
    load_identifier,
    load_tagger,
    save_identifier,
    save_tagger,
)
from wattmend.llm.pii import PiiTagger
from wattmend.llm.pii_examples import generate_training_examples


def test_identifier_save_and_load_preserves_predictions(spark, tmp_path):
    texts = [generate_text(Random(1), 200, lang) for lang in SYLLABLES]
    path = str(tmp_path / "models" / "languages.npz")
    identifier = replace(
        LanguageIdentifier.fit(documents(spark, texts, langs=list(SYLLABLES))),
        switch_penalty=2.0,
    )
    save_identifier(spark, identifier, path)
    loaded = load_identifier(spark, path)
    docs = documents(spark, [*EDGE_CASE_TEXTS, " ".join(texts)])
    assert loaded.switch_penalty == 2.0 and collect_sorted_by_id(
        loaded.identify(docs)
    ) == collect_sorted_by_id(identifier.identify(docs))
    with pytest.raises(InvalidInput, match="not a saved personal data tagger"):
        load_tagger(spark, path)


def test_tagger_save_and_load_preserves_spans(spark, tmp_path):
    tagger = PiiTagger.fit(generate_training_examples(spark, count=300))
    path = str(tmp_path / "tagger.npz")
    save_tagger(spark, tagger, path)
    sentences_df = generate_training_examples(spark, count=100, seed=99)
    rows = load_tagger(spark, path).find(sentences_df).collect()
    assert rows == tagger.find(sentences_df).collect() and any(
        span.learned for row in rows for span in row.pii_spans
    )
