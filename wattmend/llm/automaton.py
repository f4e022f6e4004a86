"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training, with an outgoing arc for every word observed after it. Any other word
takes the failure arc, which applies the backoff weight and leads to the history that is one word shorter.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh64_intdigest

from wattmend.llm.arrays import scrambled
from wattmend.llm.texts import extract_lowercase_words, to_utf8_bytes

ROOT, END = 0, 1

_SEPARATORS = b" \t\n\x0b\x0c\r"
_TOKENS_PER_LANE = 128


def is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes from :meth:`NgramIndex.keys` that belong to unigrams."""
    return keys & 1 == 1


class NgramIndex:
    """Index of the distinct n-grams in a block of texts, with IDs assigned in order of n-gram length.

    ID 0 is the empty n-gram and the unigrams follow, so a token's ID is also its unigram ID.
    The end-of-text token also serves as the history of the next text's first word.
    """

    def __init__(self, texts: pa.Array, is_training: np.ndarray, order: int) -> None:
        words = extract_lowercase_words(*to_utf8_bytes(texts), _SEPARATORS)
        encoded = words.values.dictionary_encode()
        token_ids = np.insert(
            encoded.indices.to_numpy() + (END + 1), words.offsets, END
        )
        self.vocabulary = encoded.dictionary
        self.width = len(encoded.dictionary) + END + 1
        self.tokens = token_ids[1:]
        self.offsets = words.offsets + np.arange(len(words.offsets))
        training_mask = np.concatenate(
            [[False], np.repeat(is_training, np.diff(self.offsets))]
        )

        roots = np.full(self.width, ROOT, np.int32)
        levels = [
            (
                roots,
                np.arange(self.width, dtype=np.int32),
                roots,
                _count_occurrences(token_ids[training_mask], self.width),
            )
        ]
        self.bounds = [END, self.width]
        ngram_ending_at = token_ids
        for length in range(2, order + 1):
            positions = 1 + np.flatnonzero(
                (ngram_ending_at[:-1] != ROOT)
                & ((token_ids[:-1] != END) | (length == 2))
            )
            codes, uniques = pd.factorize(
                ngram_ending_at[positions - 1].astype(np.int64) * self.width
                + token_ids[positions]
            )
            seen_at = np.empty(len(uniques), np.int64)
            seen_at[codes] = positions
            counts = _count_occurrences(codes[training_mask[positions]], len(uniques))
            levels.append(
                (
                    ngram_ending_at[seen_at - 1],
                    token_ids[seen_at],
                    ngram_ending_at[seen_at],
                    counts,
                )
            )
            ngram_ending_at = np.full_like(token_ids, ROOT)
            ngram_ending_at[positions] = self.bounds[-1] + codes
            self.bounds.append(self.bounds[-1] + len(uniques))
        # Per n-gram: prefix (without the last token), last token, suffix (without the first token) and training count.
        self.history, self.last, self.suffix, self.counts = map(
            np.concatenate, zip(*levels)
        )

    def longer_levels(self) -> list[slice]:
        """Return the ID range of each n-gram order, starting with bigrams."""
        return [slice(*level) for level in pairwise(self.bounds[1:])]

    def keys(self) -> np.ndarray:
        """Return a hash of each n-gram that is stable across blocks: 63 bits for unigrams, 56 for higher orders."""
        keys = np.zeros(len(self.last), np.uint64)
        token_bytes = [b"", *self.vocabulary.to_numpy(zero_copy_only=False)]
        keys[END : self.width] = (
            np.fromiter(map(xxh64_intdigest, token_bytes), np.uint64) | 1
        )
        for level in self.longer_levels():
            keys[level] = (
                scrambled(scrambled(keys[self.history[level]]) + keys[self.last[level]])
                >> 8
                << 8
            )
        return keys


def _count_occurrences(ids: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(ids, minlength=size).astype(np.int32)


@dataclass(frozen=True)
class DirichletSmoothing:
    """Interpolated smoothing with a Dirichlet prior (MacKay and Peto, 1995) over an add-one unigram model.

    ``P(w | h) = (count(h w) + a * P(w | shorter h)) / (count(h) + a)``, where ``a = strength + novelty * count(h)``.
    The ``novelty`` term reserves probability mass for unseen words even after a very frequent history.
    """

    strength: float = 50.0
    novelty: float = 2.0

    def __post_init__(self) -> None:
        if self.strength <= 0 or self.novelty < 0:
            raise ValueError(
                "strength must be positive, and novelty must not be negative"
            )

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return each history's backoff weight: the probability mass assigned to the lower-order model."""
        prior = self.strength + self.novelty * history_counts
        return prior / (history_counts + prior)


class BackoffAutomaton:
    """The states and arcs of the corpus model that are reachable from one block of texts. Weights are in log10.

    ``counts`` holds the corpus-wide count of each n-gram, and ``unigram_denominator`` normalizes the add-one
    unigram counts.
    """

    def __init__(
        self,
        ngrams: NgramIndex,
        counts: np.ndarray,
        unigram_denominator: int,
        smoothing: DirichletSmoothing,
    ) -> None:
        num_states = ngrams.bounds[-2]
        backoff = smoothing.backoff(counts[:num_states])
        probs = (counts + 1) / unigram_denominator
        for level in ngrams.longer_levels():
            history = ngrams.history[level]
            mle_probs = counts[level] / counts[history].clip(min=1)
            backoff_weights = backoff[history]
            probs[level] = (1 - backoff_weights) * mle_probs + backoff_weights * probs[
                ngrams.suffix[level]
            ]

        # The root has an arc for every token, including out-of-vocabulary ones, so backoff always terminates.
        has_arc = counts > 0
        has_arc[END : ngrams.width] = True
        arcs = np.flatnonzero(has_arc).astype(np.int32)
        self.order = len(ngrams.bounds) - 1
        self.width = ngrams.width
        self.arcs = pd.Index(
            ngrams.history[arcs].astype(np.int64) * ngrams.width + ngrams.last[arcs]
        )
        self.weights = np.log10(probs[arcs])
        self.targets = np.where(arcs < num_states, arcs, ngrams.suffix[arcs])
        self.targets[ngrams.last[arcs] == END] = END if self.order > 1 else ROOT
        self.failures = ngrams.suffix[:num_states]
        self.failure_weights = np.log10(backoff)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token from a single stateful left-to-right pass.

        The token stream is split into lanes that NumPy advances in lockstep. A state depends on at most
        ``order - 1`` tokens, so a lane with that much overlap starts its segment in the previous lane's final state.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _TOKENS_PER_LANE), constant_values=END
        )
        steps = sliding_window_view(padded, overlap + _TOKENS_PER_LANE)[
            ::_TOKENS_PER_LANE
        ].T
        states = np.full(steps.shape[1], ROOT)
        scores = np.zeros(steps.shape)
        for step_tokens, step_scores in zip(np.ascontiguousarray(steps), scores):
            pending_lanes = np.arange(len(states))
            while len(pending_lanes):
                arcs = self.arcs.get_indexer(
                    states[pending_lanes] * self.width + step_tokens[pending_lanes]
                )
                matched_lanes = pending_lanes[arcs >= 0]
                matched_arcs = arcs[arcs >= 0]
                pending_lanes = pending_lanes[arcs < 0]
                step_scores[matched_lanes] += self.weights[matched_arcs]
                states[matched_lanes] = self.targets[matched_arcs]
                step_scores[pending_lanes] += self.failure_weights[
                    states[pending_lanes]
                ]
                states[pending_lanes] = self.failures[states[pending_lanes]]
        return scores[overlap:].T.ravel()[: len(tokens)]
