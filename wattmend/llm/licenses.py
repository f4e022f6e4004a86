"""Detect license texts and notices in documents.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects a small set of fingerprints from each text. An inverted index
of template fingerprints gives the candidate templates and their positions in a document. A banded word-level local
alignment around each position then measures template coverage. No shuffle is required.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wattmend.llm.arrays import (
    lengths_to_offsets,
    find_sequence_indices,
    ranges,
    find_run_offsets,
    segment_sums,
)
from wattmend.llm.columns import sanitize_text, with_computed_columns
from wattmend.llm.license_templates import LicenseTemplate
from wattmend.llm.texts import (
    Words,
    classify_code_points,
    to_code_points,
    extract_words,
)

_MATCHES_TYPE = "array<struct<license:string,coverage:double,start:int,end:int>>"
_MAX_TEMPLATE_CHARS = 32 << 20
# Each alignment cell packs score, match count and start position into one integer, so a single max selects all three.
_PACKED_FIELD_RANGE = 1 << 20
_MATCH = 2 * _PACKED_FIELD_RANGE**2 + _PACKED_FIELD_RANGE
_MISMATCH = -(_PACKED_FIELD_RANGE**2)
_GAP = -(_PACKED_FIELD_RANGE**2)


class Alignment(NamedTuple):
    """A local alignment with ``matched`` template words in the document word range ``[first, stop)``."""

    score: int
    matched: int
    first: int
    stop: int


def align_banded(
    template: np.ndarray, words: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment that keeps word i of ``template`` within ``band`` of word ``diagonal + i``.

    A match scores 2. Each mismatch, insertion or deletion costs 1.
    """
    band_start, width = diagonal - band, 2 * band + 1
    positions = band_start + np.arange(len(template) + width - 1)
    band_words = np.where(
        (positions >= 0) & (positions < len(words)),
        words.take(positions, mode="clip"),
        -1,
    )
    cells = np.where(
        sliding_window_view(band_words, width) == template[:, None], _MATCH, _MISMATCH
    )
    columns = np.arange(width)
    prev_row, gap_penalties = columns, _GAP * columns
    for row_idx, row in enumerate(cells):
        row += np.maximum(prev_row, row_idx + columns)
        np.maximum(row[:-1], prev_row[1:] + _GAP, out=row[:-1])
        row[:] = prev_row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
    row_idx, col_idx = divmod(int(cells.argmax()), width)
    score, remainder = divmod(int(cells[row_idx, col_idx]), _PACKED_FIELD_RANGE**2)
    return Alignment(
        score,
        remainder // _PACKED_FIELD_RANGE,
        band_start + remainder % _PACKED_FIELD_RANGE,
        band_start + row_idx + col_idx + 1,
    )


class LicenseScanner:
    """Match documents against license templates, comparing only alphanumeric characters and ignoring case.

    A fingerprint is the minimum of ``window`` consecutive hashes of ``gram_chars`` characters each, so any passage of
    ``gram_chars + window - 1`` characters shared by a document and a template is detected. Templates must be at least
    that long. A template is a candidate if the document contains at least ``min_shared`` of its fingerprints.
    Candidates are aligned with at most ``band`` words of drift, and a match must cover at least ``min_coverage`` of
    the template's words. The templates are broadcast, so they are limited to 32 million characters in total.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        *,
        min_coverage: float = 0.8,
        min_shared: float = 0.2,
        gram_chars: int = 12,
        window: int = 6,
        band: int = 24,
    ) -> None:
        if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates exceed {_MAX_TEMPLATE_CHARS} characters; scan for them in parts"
            )
        self.min_coverage = min_coverage
        self.gram_chars = gram_chars
        self.window = window
        self.band = band
        self.licenses = [template.license for template in templates]
        texts = pa.array([template.text for template in templates], pa.string())
        words = _words(texts)
        keywords = _words(
            pa.array([template.keywords for template in templates], pa.string())
        )
        self._vocabulary = pa.concat_arrays([words.values, keywords.values]).unique()
        self._words = np.split(self._numbered(words), words.offsets[1:-1])
        self._keywords = [
            set(ids.tolist())
            for ids in np.split(self._numbered(keywords), keywords.offsets[1:-1])
        ]

        hashes, template_ids, positions = self.fingerprints(texts)
        distinct_counts = np.bincount(
            np.unique(template_ids << 32 | hashes) >> 32, minlength=len(templates)
        )
        if not distinct_counts.all():
            raise ValueError(
                f"a template needs at least {gram_chars + window - 1} letters and digits"
            )
        sort_order = np.argsort(hashes, kind="stable")
        self._needed = min_shared * distinct_counts
        self._offsets = find_run_offsets(hashes[sort_order])
        self._index = pd.Index(hashes[sort_order][self._offsets[:-1]])
        self._posted_templates = template_ids[sort_order]
        self._posted_words = _find_word_indices(words, template_ids, positions)[
            sort_order
        ]

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``license_matches``, an array of ``license``, ``coverage``, ``start`` and ``end``, sorted by start.

        Positions are in code points. Every occurrence in the full text is reported. When matches mostly overlap, the
        highest alignment score wins, with ties broken by coverage and then by template order. Null and empty texts
        have no matches, and duplicate rows get identical results.
        """
        return with_computed_columns(
            docs,
            f"license_matches {_MATCHES_TYPE}",
            lambda: self._matches,
            sanitize_text(text),
        )

    def fingerprints(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the winnowed hashes, each hash's text index, and its position in alphanumeric characters."""
        normalized, offsets = _normalize_texts(texts)
        is_alnum = normalized > 0
        chars = normalized[is_alnum]
        offsets = lengths_to_offsets(segment_sums(is_alnum, offsets, np.int32))
        num_chars = len(chars)
        window_chars = self.gram_chars + self.window - 1
        chars = np.pad(chars, (0, window_chars + 1))

        hashes = np.zeros(num_chars + self.window, np.uint32)
        for shift in range(self.gram_chars):
            hashes += chars[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        min_hashes = hashes[: num_chars + 1].copy()
        for shift in range(1, self.window):
            np.minimum(
                min_hashes, hashes[shift : shift + len(min_hashes)], out=min_hashes
            )

        is_selected = min_hashes != np.roll(min_hashes, 1)
        is_selected[offsets] = True
        tail_lengths = np.minimum(np.diff(offsets), window_chars - 1)
        is_selected[ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        positions = np.flatnonzero(is_selected[:num_chars])
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
        )
        return min_hashes[positions], text_ids, positions - offsets[text_ids]

    def _matches(self, texts: pa.Array) -> list[list]:
        matches: list[list] = [[] for _ in range(len(texts))]
        text_ids, template_ids, positions, template_positions = self._seeds(texts)
        candidate_rows, text_ids = np.unique(text_ids, return_inverse=True)
        words = _words(texts.take(candidate_rows))
        word_ids = self._numbered(words)
        seeds = np.stack(
            [
                template_ids,
                _find_word_indices(words, text_ids, positions),
                template_positions,
            ]
        )
        for row, (word_start, word_stop), (seed_start, seed_stop) in zip(
            candidate_rows,
            pairwise(words.offsets),
            pairwise(find_run_offsets(text_ids)),
        ):
            for name, coverage, alignment in self._distinct_matches(
                word_ids[word_start:word_stop], seeds[:, seed_start:seed_stop]
            ):
                start = words.starts[word_start + alignment.first]
                end = words.ends[word_start + alignment.stop - 1]
                matches[row].append((name, coverage, start, end))
        return [matches]

    def _seeds(self, texts: pa.Array) -> np.ndarray:
        """Return the fingerprint hits of candidate templates.

        The four rows hold the text index, template index, position in the text and word index in the template.
        """
        hashes, text_ids, positions = self.fingerprints(texts)
        entries = self._index.get_indexer(hashes)
        hits = np.flatnonzero(entries >= 0)
        posting_starts = self._offsets[entries[hits]]
        posting_counts = self._offsets[entries[hits] + 1] - posting_starts
        hits = np.repeat(hits, posting_counts)
        postings = ranges(posting_starts, posting_counts)
        sort_order = np.lexsort(
            [entries[hits], self._posted_templates[postings], text_ids[hits]]
        )
        hits = hits[sort_order]
        postings = postings[sort_order]

        text_ids = text_ids[hits]
        template_ids = self._posted_templates[postings]
        pair_offsets = find_run_offsets(text_ids, template_ids)
        distinct_counts = np.diff(
            np.searchsorted(
                find_run_offsets(text_ids, template_ids, entries[hits]), pair_offsets
            )
        )
        is_candidate = np.repeat(
            distinct_counts >= self._needed[template_ids[pair_offsets[:-1]]],
            np.diff(pair_offsets),
        )
        return np.stack(
            [text_ids, template_ids, positions[hits], self._posted_words[postings]]
        )[:, is_candidate]

    def _distinct_matches(
        self, word_ids: np.ndarray, seeds: np.ndarray
    ) -> list[tuple[str, float, Alignment]]:
        """Return one document's matches in text order, dropping those mostly covered by better matches."""
        doc_vocabulary = set(word_ids.tolist())
        candidates = []
        for start, stop in pairwise(find_run_offsets(seeds[0])):
            template_id = seeds[0, start]
            if self._keywords[template_id] <= doc_vocabulary:
                candidates += self._occurrences(
                    template_id, word_ids, *seeds[1:, start:stop]
                )
        is_covered = np.zeros(len(word_ids), bool)
        selected = []
        for name, coverage, alignment in sorted(
            candidates, key=lambda match: (-match[2].score, -match[1])
        ):
            if is_covered[alignment.first : alignment.stop].mean() < 0.5:
                is_covered[alignment.first : alignment.stop] = True
                selected.append((name, coverage, alignment))
        return sorted(selected, key=lambda match: match[2].first)

    def _occurrences(
        self,
        template_id: int,
        word_ids: np.ndarray,
        positions: np.ndarray,
        template_positions: np.ndarray,
    ) -> Iterator[tuple[str, float, Alignment]]:
        """Align around each seed diagonal by descending seed count, skipping those covered by a previous band."""
        template_words = self._words[template_id]
        visited = set()
        # A wider band could contain the entire next occurrence of a short template and match that one instead.
        band = min(self.band, len(template_words) // 2)
        for diagonal, _ in Counter(
            (positions - template_positions).tolist()
        ).most_common():
            if diagonal not in visited:
                visited.update(range(diagonal - band // 2, diagonal + band // 2 + 1))
                alignment = align_banded(template_words, word_ids, diagonal, band)
                coverage = alignment.matched / len(template_words)
                span_words = word_ids[alignment.first : alignment.stop]
                if (
                    coverage
                    and coverage >= self.min_coverage
                    and self._keywords[template_id] <= set(span_words.tolist())
                ):
                    yield self.licenses[template_id], coverage, alignment

    def _numbered(self, words: Words) -> np.ndarray:
        return pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points, with non-alphanumeric characters set to 0, and the text offsets."""
    code_points, offsets = to_code_points(texts)
    return (
        classify_code_points(
            code_points,
            lambda character: character.isalnum() * ord(character.lower()[0]),
            np.uint32,
        ),
        offsets,
    )


def _words(texts: pa.Array) -> Words:
    """Tokenize texts into words, with start and end positions relative to each text."""
    normalized, offsets = _normalize_texts(texts)
    words = extract_words(normalized, normalized > 0, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(words.offsets))
    return words._replace(
        starts=words.starts - text_starts, ends=words.ends - text_starts
    )


def _find_word_indices(
    words: Words, text_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Map each alphanumeric character position to the index of the word that contains it within its text."""
    char_offsets = lengths_to_offsets(words.ends - words.starts)
    first_word = words.offsets[text_ids]
    return (
        find_sequence_indices(char_offsets[first_word] + positions, char_offsets)
        - first_word
    )
