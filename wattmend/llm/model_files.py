"""Save and load small trained models, so that every delivery of a corpus is processed with the same models.

Each model is stored as one NumPy archive on any file system that Spark can access. Loading never uses pickle.
"""

import json
from io import BytesIO
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from wattmend.errors import InvalidInput
from wattmend.llm.crf import ChainCrf
from wattmend.llm.language import LanguageIdentifier
from wattmend.llm.pii import PiiTagger
from wattmend.sources import files

_IDENTIFIER = "language identifier"
_TAGGER = "personal data tagger"


def save_identifier(
    spark: SparkSession, identifier: LanguageIdentifier, path: str
) -> None:
    """Save a language identifier, including its penalties."""
    _save_model(spark, path, _IDENTIFIER, vars(identifier))


def load_identifier(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load an identifier saved by :func:`save_identifier`. It predicts exactly the same labels as the original."""
    return LanguageIdentifier(**_load_model(spark, path, _IDENTIFIER))


def save_tagger(spark: SparkSession, tagger: PiiTagger, path: str) -> None:
    """Save a PII tagger."""
    _save_model(
        spark,
        path,
        _TAGGER,
        {"kinds": tagger.kinds, "lexicon": tagger.lexicon, **vars(tagger.crf)},
    )


def load_tagger(spark: SparkSession, path: str) -> PiiTagger:
    """Load a tagger saved by :func:`save_tagger`. It detects exactly the same spans as the original."""
    state = _load_model(spark, path, _TAGGER)
    return PiiTagger(
        state["kinds"],
        state["lexicon"],
        ChainCrf(state["weights"], state["transitions"]),
    )


def _save_model(
    spark: SparkSession, path: str, model_type: str, state: dict[str, Any]
) -> None:
    arrays = {
        name: value for name, value in state.items() if isinstance(value, np.ndarray)
    }
    json_values = {name: value for name, value in state.items() if name not in arrays}
    archive = BytesIO()
    np.savez_compressed(
        archive, model=model_type, values=json.dumps(json_values), **arrays
    )
    files.write_bytes(spark, path, archive.getvalue())


def _load_model(spark: SparkSession, path: str, model_type: str) -> dict[str, Any]:
    state = dict(np.load(BytesIO(files.read_bytes(spark, path)), allow_pickle=False))
    if str(state.pop("model", "")) != model_type:
        raise InvalidInput([f"{path} is not a saved {model_type}"])
    return json.loads(str(state.pop("values"))) | state
