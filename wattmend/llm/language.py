"""Document-level and span-level language identification, including mixed-language text.

A word's script restricts its candidates to the languages written in that script. Candidates are scored with naive
Bayes on hashed character n-grams. Viterbi decoding then labels the words, with a penalty for each language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.llm.arrays import (
    group_into_lists,
    find_sequence_indices,
    slice_by_size,
    to_struct_array,
    find_run_offsets,
    segment_sums,
)
from wattmend.llm.columns import (
    MAX_BATCH_BYTES,
    sanitize_text,
    temp_column_name,
    with_computed_columns,
)
from wattmend.llm.texts import (
    classify_code_points,
    to_code_points,
    to_utf8_bytes,
    extract_words,
)
from wattmend.llm.viterbi import decode_best_paths, make_switch_penalty_step

UNDETERMINED = "und"

# The Unicode blocks of each script. A mixed-script word is assigned the script listed last.
SCRIPTS = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}
_NO_LETTER, _OTHER_SCRIPT, _FIRST_SCRIPT = range(3)
_SCRIPT_COUNT = _FIRST_SCRIPT + len(SCRIPTS)

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_FEATURE_COUNT = (1 << _BUCKET_BITS) + _SCRIPT_COUNT
_MAX_LANGUAGES = 256
_SAMPLE_BUCKETS = 1 << 40
_POOLED_WEIGHT = 0.01
_MAX_SCORES_PER_BATCH = 16 << 20
_RESULT_TYPE = "struct<lang_pred:string,score:double,lang_spans:array<struct<lang:string,start:int,end:int>>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with ``weights`` indexed by (n-gram bucket, language), ``written_in`` by (script, language).

    Scores are natural logarithms. Each word's penalty against a candidate is capped at ``word_limit``, so that a
    single name or loanword cannot outweigh the ``switch_penalty``.
    """

    languages: list[str]
    weights: np.ndarray = field(repr=False)
    written_in: np.ndarray = field(repr=False)
    switch_penalty: float = 12.0
    word_limit: float = 8.0

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        examples_per_language: int = 5000,
        min_script_share: float = 0.05,
        label: str = "lang",
        key: str = "doc_id",
        text: str = "text",
    ) -> LanguageIdentifier:
        """Train on the rows with a non-null label. Executors count n-grams, and the driver collects only the totals.

        Languages with more than ``examples_per_language`` rows are downsampled to about that many by a hash of ``key``
        and text. A language is a candidate for each script that covers at least ``min_script_share`` of its words.
        The model is broadcast, so a ``label`` column with more than 256 distinct values raises ``ValueError``.
        """
        examples_df = labelled_df.select(
            F.col(label).cast("string").alias("label"),
            sanitize_text(text).alias("text"),
            F.pmod(F.xxhash64(key, text), _SAMPLE_BUCKETS).alias("share"),
        ).where("label IS NOT NULL")
        label_counts = dict(
            examples_df.groupBy("label")
            .count()
            .orderBy(F.desc("count"), "label")
            .take(_MAX_LANGUAGES + 1)
        )
        if len(label_counts) > _MAX_LANGUAGES:
            raise ValueError(f"{label} has more than {_MAX_LANGUAGES} different values")

        feature_counts = np.zeros((len(label_counts), _FEATURE_COUNT))
        if label_counts:
            indexed_df = examples_df.withColumn(
                "label",
                (F.array_position(F.lit(list(label_counts)), F.col("label")) - 1).cast(
                    "int"
                ),
            )
            sample_thresholds = F.lit(
                [
                    _SAMPLE_BUCKETS * examples_per_language / count
                    for count in label_counts.values()
                ]
            )
            sampled_df = indexed_df.where(
                F.col("share") < F.get(sample_thresholds, "label")
            )
            partial_counts_df = sampled_df.mapInArrow(
                _count_features, "cell long, count double"
            )
            totals = (
                partial_counts_df.groupBy("cell")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            feature_counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

        ngram_probs, script_probs = (
            counts / counts.sum(axis=0).clip(min=1)
            for counts in np.split(feature_counts.T, [1 << _BUCKET_BITS])
        )
        pooled_probs = (
            ngram_probs.sum(axis=1, keepdims=True) + 1 / len(ngram_probs)
        ) / (len(label_counts) + 1)
        weights = (
            np.log((1 - _POOLED_WEIGHT) * ngram_probs + _POOLED_WEIGHT * pooled_probs)
            / _MAX_NGRAM_LENGTH
        )
        written_in = (script_probs > 0) & (script_probs >= min_script_share)
        return cls(
            list(label_counts), np.ascontiguousarray(weights, np.float32), written_in
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_spans``, computed solely from each document's full text.

        ``score`` is the fraction of letters in a language's spans, with each span weighted by its confidence.
        ``lang_pred`` is the highest-scoring language; ties go to the one with more labelled rows. Letters in a script
        with no candidate language count towards no language. Spans have ``lang``, ``start`` and ``end`` fields, with
        offsets in code points.

        Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if the model has
        no languages. Duplicate rows get the same prediction.
        """
        predictions_df, result_col = self._with_findings(docs, text)
        return predictions_df.withColumns(
            {
                name: F.col(result_col)[name]
                for name in ("lang_pred", "score", "lang_spans")
            }
        ).drop(result_col)

    def keep(
        self,
        docs: DataFrame,
        languages: list[str] | None = None,
        min_score: float = 0.3,
        text: str = "text",
    ) -> DataFrame:
        """Keep documents identified as one of ``languages`` (default: all trained) with at least ``min_score``."""
        predictions_df, result_col = self._with_findings(docs, text)
        allowed_languages = [
            lang
            for lang in (self.languages if languages is None else languages)
            if lang != UNDETERMINED
        ]
        return predictions_df.where(
            F.col(result_col)["lang_pred"].isin(allowed_languages)
            & (F.col(result_col)["score"] >= min_score)
        ).drop(result_col)

    def _with_findings(self, docs: DataFrame, text: str) -> tuple[DataFrame, str]:
        """Add a temporary column of predictions and return the DataFrame and the column name."""
        result_col = temp_column_name()
        if not self.languages:
            return (
                docs.withColumn(
                    result_col,
                    F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                        _RESULT_TYPE
                    ),
                ),
                result_col,
            )
        batch_options = {
            "portion": _MAX_SCORES_PER_BATCH // max(len(self.languages), 8),
            "by_length": True,
        }
        return (
            with_computed_columns(
                docs,
                f"{result_col} {_RESULT_TYPE}",
                lambda: self._label,
                sanitize_text(text),
                **batch_options,
            ),
            result_col,
        )

    def _label(self, texts: pa.Array) -> list[pa.Array]:
        vocab = _BatchVocabulary(texts)
        words, word_ids = vocab.words, vocab.used
        scores, has_candidates = self._word_scores(vocab)
        emissions = scores.take(word_ids, axis=0)
        labels = decode_best_paths(
            emissions,
            words.offsets,
            make_switch_penalty_step(len(self.languages), self.switch_penalty),
        )

        span_offsets = np.union1d(find_run_offsets(labels), words.offsets)
        doc_indices = find_sequence_indices(span_offsets[:-1], words.offsets)
        span_labels = labels[span_offsets[:-1]]
        span_scores = segment_sums(emissions, span_offsets, np.float64)
        confidence = np.exp(
            span_scores[np.arange(len(doc_indices)), span_labels]
            - np.logaddexp.reduce(span_scores, axis=1)
        )
        span_weights = confidence * segment_sums(
            (vocab.letters * has_candidates)[word_ids], span_offsets, np.int64
        )
        language_weights = np.zeros((len(texts), len(self.languages)))
        np.add.at(language_weights, (doc_indices, span_labels), span_weights)

        letter_counts = segment_sums(vocab.letters[word_ids], words.offsets, np.int64)
        language_names = pa.array([*self.languages, UNDETERMINED])
        doc_starts = vocab.text_offsets[doc_indices]
        doc_has_letters = letter_counts[doc_indices] > 0
        start = words.starts[span_offsets[:-1]] - doc_starts
        end = words.ends[span_offsets[1:] - 1] - doc_starts
        spans = to_struct_array(
            lang=language_names.take(span_labels), start=start, end=end
        ).filter(doc_has_letters)
        predictions = {
            "lang_pred": language_names.take(
                np.where(
                    letter_counts > 0,
                    language_weights.argmax(axis=1),
                    len(self.languages),
                )
            ),
            "score": (language_weights.max(axis=1) / letter_counts.clip(min=1)).clip(
                max=1
            ),
            "lang_spans": group_into_lists(
                spans, doc_indices[doc_has_letters], len(texts)
            ),
        }
        return [to_struct_array(**predictions)]

    def _word_scores(self, vocab: _BatchVocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's language scores (0 for the best) and whether its script has any candidates."""
        position_scores = sum(
            self.weights.take(buckets, axis=0) for buckets in vocab.gram_buckets()
        )
        is_candidate = self.written_in[vocab.scripts]
        has_candidates = self.written_in.any(axis=1)[vocab.scripts]
        scores = segment_sums(position_scores, vocab.place_offsets, np.float32)
        scores[~has_candidates], is_candidate[~has_candidates] = 0, True
        scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        return (
            np.where(is_candidate, scores.clip(min=-self.word_limit), -np.inf),
            has_candidates,
        )


class _BatchVocabulary:
    """The dictionary-encoded words of a batch of texts.

    ``used`` maps each of ``words`` to its vocabulary index. Scripts, letter counts and n-grams are per distinct word.
    """

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.text_offsets = to_code_points(texts)
        case_folded = classify_code_points(code_points, _fold_case, np.uint32)
        self.words = extract_words(case_folded, case_folded > 0, self.text_offsets)
        encoded = self.words.values.dictionary_encode()
        self.used = encoded.indices.to_numpy()

        data, byte_offsets = to_utf8_bytes(encoded.dictionary)
        vocab_code_points = np.frombuffer(data, np.uint32)
        offsets = byte_offsets // 4
        script_ids = classify_code_points(vocab_code_points, _get_script_id, np.uint8)
        self.scripts = np.maximum.reduceat(script_ids, offsets[:-1])
        self.letters = segment_sums(script_ids != _NO_LETTER, offsets, np.int32)
        # Each word has one position per character plus a zero terminator, which also marks the next word's start.
        self._places = np.insert(vocab_code_points, offsets, 0)
        self.place_offsets = offsets + np.arange(len(offsets))

    def gram_buckets(self) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram ending at each position, truncated at the word's start."""
        hashes = np.zeros_like(self._places)
        continues_word = self._places[:-1] != 0
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            mixed = (
                hashes[:-1] * continues_word
                + self._places[1:]
                + np.uint32(length << 24)
            ) * np.uint32(0x9E3779B1)
            hashes[1:] = mixed ^ mixed >> 15
            yield mixed >> (32 - _BUCKET_BITS)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and words per script for each language in a partition."""
    counts_by_label: dict[int, np.ndarray] = {}
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            counts = counts_by_label.setdefault(label, np.zeros(_FEATURE_COUNT))
            for row_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES
            ):
                vocab = _BatchVocabulary(texts[row_slice])
                word_counts = np.bincount(vocab.used) * (vocab.letters > 0)
                counts[-_SCRIPT_COUNT:] += np.bincount(
                    vocab.scripts, word_counts, _SCRIPT_COUNT
                )
                position_counts = np.repeat(word_counts, np.diff(vocab.place_offsets))
                counts += sum(
                    np.bincount(buckets, position_counts, _FEATURE_COUNT)
                    for buckets in vocab.gram_buckets()
                )
    for label, counts in counts_by_label.items():
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": label * _FEATURE_COUNT + nonzero_indices,
                "count": counts[nonzero_indices],
            }
        )


def _fold_case(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for a word separator."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _get_script_id(character: str) -> int:
    if not character.isalpha():
        return _NO_LETTER
    code_point = ord(character)
    indexed_scripts = enumerate(SCRIPTS.values(), _FIRST_SCRIPT)
    return next(
        (
            script_id
            for script_id, blocks in indexed_scripts
            for low, high in blocks
            if low <= code_point <= high
        ),
        _OTHER_SCRIPT,
    )
