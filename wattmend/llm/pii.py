"""Detect and redact personally identifiable information (PII).

Regex patterns detect the PII types that can be validated. A conditional random field (CRF) over word-shape features,
trained on a small labelled dataset, detects types that depend on shape and context, such as names and street addresses.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.llm.arrays import find_sequence_indices, find_run_offsets
from wattmend.llm.columns import (
    mask_spans,
    sanitize_text,
    temp_column_name,
    with_computed_columns,
)
from wattmend.llm.crf import OUTSIDE_LABEL, ChainCrf
from wattmend.llm.pii_patterns import PATTERNS
from wattmend.llm.word_shapes import Tokens, feature_count

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,learned:boolean>>"
_MIN_STEM_LINES = 8
_MAX_BATCH_BYTES = 1 << 18

Span = tuple[str, int, int, bool]


@dataclass(frozen=True)
class PiiTagger:
    """PII tagger that combines regex patterns with a CRF.

    ``kinds`` lists the labels of ``crf`` that follow the "outside" label, and ``lexicon`` is the model's vocabulary.
    """

    kinds: list[str]
    lexicon: np.ndarray = field(repr=False)
    crf: ChainCrf = field(repr=False)

    @classmethod
    def fit(
        cls, examples: DataFrame, *, max_examples: int = 20_000, epochs: int = 8
    ) -> PiiTagger:
        """Train on sentences with a ``text`` column and ``spans`` structs of ``kind``, ``start`` and ``end``.

        The training set is collected to the driver, so only the first ``max_examples`` rows in hash order are used.
        Null span arrays and spans with a null field are ignored. If there are no labelled spans, the resulting tagger
        detects regex matches only.
        """
        shuffled_df = examples.select(
            sanitize_text("text").alias("text"), "spans"
        ).orderBy(F.xxhash64("text", "spans"))
        rows = shuffled_df.limit(max_examples).collect()
        annotations = [
            (row_idx, span.kind, span.start, span.end)
            for row_idx, row in enumerate(rows)
            for span in row.spans or []
            if span and None not in (span.kind, span.start, span.end)
        ]
        kinds = sorted({kind for _, kind, _, _ in annotations})
        tokens = Tokens(pa.array([row.text for row in rows], pa.string()))
        labels = np.full(len(tokens.starts), OUTSIDE_LABEL)
        for row_idx, kind, start, end in annotations:
            text_start, text_end = tokens.text_offsets[row_idx : row_idx + 2]
            start_token, end_token = np.searchsorted(
                tokens.starts,
                np.clip([text_start + start, text_start + end], text_start, text_end),
            )
            labels[start_token:end_token] = 1 + kinds.index(kind)

        lexicon = tokens.frequent_stems(_MIN_STEM_LINES)
        shape = feature_count(lexicon), 1 + len(kinds)
        return cls(
            kinds,
            lexicon,
            ChainCrf.fit(
                tokens.features(lexicon), labels, tokens.offsets, shape, epochs
            ),
        )

    def find(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "pii_spans"
    ) -> DataFrame:
        """Add a column of PII spans with ``kind``, ``start``, ``end`` (code points, end exclusive) and ``learned``.

        Spans are sorted by start; ties follow ``PATTERNS`` order, with CRF (``learned``) spans last. All regex spans
        are kept, even if they overlap. A CRF span is dropped if a regex span contains it. Null and empty texts have
        no spans, long texts are not truncated, and duplicate rows get identical spans.
        """
        return with_computed_columns(
            docs,
            f"{output_col} {_SPANS_TYPE}",
            lambda: self._spans,
            sanitize_text(text_col),
            portion=_MAX_BATCH_BYTES,
        )

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Other texts are unchanged."""
        temp_col = temp_column_name()
        redacted_df = with_computed_columns(
            docs,
            f"{temp_col} string",
            lambda: self._redacted,
            sanitize_text(text_col),
            portion=_MAX_BATCH_BYTES,
        )
        return redacted_df.withColumn(text_col, F.coalesce(temp_col, text_col)).drop(
            temp_col
        )

    def _redacted(self, texts: pa.Array) -> list[list[str | None]]:
        """Redact a batch, returning None for texts without PII. Masking here avoids a second Python worker per task."""

        def redact_text(text: pa.Scalar, spans: list[Span]) -> str:
            masks = [
                {"start": start, "end": end, "mask": f"[{kind.upper()}]"}
                for kind, start, end, _ in spans
            ]
            return mask_spans(text.as_py(), masks)

        return [
            [
                redact_text(text, spans) if spans else None
                for text, spans in zip(texts, *self._spans(texts))
            ]
        ]

    def _spans(self, texts: pa.Array) -> list[list[list[Span]]]:
        regex_spans: list[list[Span]] = [[] for _ in range(len(texts))]
        candidate_rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]"))
        candidate_texts = texts.take(candidate_rows)
        for pattern in PATTERNS:
            for row_idx in candidate_rows[
                np.flatnonzero(pc.match_substring_regex(candidate_texts, pattern.clue))
            ]:
                regex_spans[row_idx] += [
                    (pattern.kind, *span, False)
                    for span in pattern.spans(texts[row_idx].as_py())
                ]
        return [
            [
                _merge_spans(*spans) if any(spans) else []
                for spans in zip(regex_spans, self._learned_spans(texts))
            ]
        ]

    def _learned_spans(self, texts: pa.Array) -> list[list[Span]]:
        tokens = Tokens(texts)
        labels = self.crf.decode(tokens.features(self.lexicon), tokens.offsets)
        run_offsets = np.union1d(find_run_offsets(labels), tokens.offsets)
        pii_runs = np.flatnonzero(labels[run_offsets[:-1]] != OUTSIDE_LABEL)
        starts = tokens.starts[run_offsets[pii_runs]]
        ends = tokens.ends[run_offsets[pii_runs + 1] - 1]
        crf_spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row_idx, label, start, end in zip(
            find_sequence_indices(starts, tokens.text_offsets),
            labels[run_offsets[pii_runs]],
            starts,
            ends,
        ):
            text_start = tokens.text_offsets[row_idx]
            crf_spans[row_idx].append(
                (
                    self.kinds[label - 1],
                    int(start - text_start),
                    int(end - text_start),
                    True,
                )
            )
        return crf_spans


def _merge_spans(regex_spans: list[Span], crf_spans: list[Span]) -> list[Span]:
    """Return all regex spans plus the CRF spans not contained in any of them, sorted by start."""
    regex_spans = sorted(regex_spans, key=lambda span: span[1])
    starts = [span[1] for span in regex_spans]
    max_ends = list(accumulate((span[2] for span in regex_spans), max, initial=0))
    uncovered_spans = [
        span for span in crf_spans if span[2] > max_ends[bisect_right(starts, span[1])]
    ]
    return sorted(regex_spans + uncovered_spans, key=lambda span: span[1])
