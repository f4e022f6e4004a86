"""Tokenize a batch of texts and extract word-shape features for sequence tagging.

A token is a run of letters and digits, or any other single non-whitespace character. Each line is treated as a
separate sequence.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from wattmend.llm.arrays import find_sequence_indices
from wattmend.llm.texts import classify_code_points, to_code_points

_SPACE = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SYMBOL = 8
# Inclusive lower bounds of the word-length buckets after the first.
_LENGTH_BOUNDARIES = [2, 3, 4, 5, 6, 8, 10, 12, 15, 17, 20, 28]
_LENGTH_CLASSES = np.searchsorted(
    _LENGTH_BOUNDARIES, np.arange(_LENGTH_BOUNDARIES[-1] + 1), side="right"
).astype(np.int32)
_SYMBOL_COUNT = 129
_SHAPE_COUNT = 2 * (_SYMBOL_COUNT + 24 * (len(_LENGTH_BOUNDARIES) + 1)) + 1
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
# Word id 0 is padding for positions outside the line, and _FIRST_WORD - 1 is the out-of-vocabulary id.
_REPEATED, _FIRST_WORD = 1, 3
_STEM_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


class Tokens:
    """Tokenized text batch. ``starts`` and ``ends`` index its code points; ``offsets`` delimit each line's tokens.

    A word's shape encodes the class of its first character, the classes of the rest, and its length bucket.
    A symbol's shape is the symbol itself. Both also encode whether the token is preceded by whitespace.
    """

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.text_offsets = to_code_points(texts)
        classes = classify_code_points(code_points, _classify_character, np.uint8)
        padded = np.pad(classes, 1)
        is_non_space = padded != _SPACE
        is_alnum = padded & (_LOWER | _UPPER | _DIGIT) != 0
        is_boundary = ~(is_alnum[:-1] & is_alnum[1:])
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & is_non_space[1:])
        self.ends = np.flatnonzero(is_boundary & is_non_space[:-1])
        line_boundaries = np.concatenate(
            [self.text_offsets, np.flatnonzero(code_points == ord("\n"))]
        )
        self.offsets = np.unique(np.searchsorted(self.starts, line_boundaries))

        lengths = self.ends - self.starts
        first_class = classes[self.starts]
        classes[self.starts] = _SPACE
        rest_classes = np.bitwise_or.reduceat(classes, self.starts)
        word_shapes = (
            _SYMBOL_COUNT
            + 24 * _LENGTH_CLASSES.take(lengths, mode="clip")
            + (first_class >> 1) * 8
            + rest_classes
        )
        is_adjacent = self.starts == np.roll(self.ends, 1)
        is_adjacent[self.offsets[:-1]] = False
        symbols = code_points[self.starts].clip(max=_SYMBOL_COUNT - 1).astype(np.int32)
        self.shapes = (
            2 * np.where(first_class == _SYMBOL, symbols, word_shapes) + is_adjacent
        )

        # A stem packs the first eight characters of an alphabetic word into a uint64, one case-folded byte each.
        folded_bytes = np.pad(code_points.astype(np.uint8) | 0x20, (0, 8))
        prefixes = np.ndarray(len(code_points), "<u8", folded_bytes, strides=1)[
            self.starts
        ]
        self.stems = np.where(
            (first_class | rest_classes) < _DIGIT,
            prefixes & _STEM_MASKS.take(lengths, mode="clip"),
            0,
        )

    def frequent_stems(self, min_lines: int) -> np.ndarray:
        """Return the stems that occur in at least ``min_lines`` lines, often enough for a tagger to learn from."""
        line_counts = (
            pd.Series(find_sequence_indices(np.arange(len(self.stems)), self.offsets))
            .groupby(self.stems)
            .nunique()
        )
        return line_counts.index[
            (line_counts >= min_lines) & (line_counts.index != 0)
        ].to_numpy()

    def features(self, lexicon: np.ndarray) -> np.ndarray:
        """Return shape and word feature ids for each token's context window in its line, one row per feature.

        A word is encoded by its index in ``lexicon``, as out-of-vocabulary, or as a repeat of one of the previous two tokens.
        """
        lengths = np.diff(self.offsets)
        tokens_before = np.arange(len(self.starts)) - np.repeat(
            self.offsets[:-1], lengths
        )
        tokens_after = np.repeat(lengths - 1, lengths) - tokens_before
        word_ids = pd.Index(lexicon).get_indexer(self.stems) + _FIRST_WORD
        for lag in (1, 2):
            word_ids[
                (self.stems == np.roll(self.stems, lag))
                & (self.stems != 0)
                & (tokens_before >= lag)
            ] = _REPEATED
        feature_groups = [
            (self.shapes + 1, _SHAPE_COUNT),
            (word_ids, len(lexicon) + _FIRST_WORD),
        ]
        features = np.empty(
            (len(_CONTEXT_OFFSETS) * len(feature_groups), len(self.starts)), np.int64
        )
        id_offset = 0
        rows = iter(features)
        for shift in _CONTEXT_OFFSETS:
            in_line = tokens_after >= shift if shift > 0 else tokens_before >= -shift
            for values, cardinality in feature_groups:
                np.add(np.roll(values, -shift) * in_line, id_offset, out=next(rows))
                id_offset += cardinality
        return features


def feature_count(lexicon: np.ndarray) -> int:
    """Return the size of the feature space used by :meth:`Tokens.features`."""
    return len(_CONTEXT_OFFSETS) * (_SHAPE_COUNT + len(lexicon) + _FIRST_WORD)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if character.isdigit() else _SPACE if character.isspace() else _SYMBOL
