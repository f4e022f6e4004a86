"""Prediction and Shapley values for a fitted ensemble of regression trees."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from typing import Any

import numpy as np

MAX_BINS = 256
# Sentinel threshold for a node that does not split: no bin exceeds it, so all rows go left.
NO_SPLIT = MAX_BINS - 1
_CHUNK_ROWS = 2**14
# At this many rows, the bitmasks for a full level no longer fit in CPU cache, so trees are traversed depth-first.
_LARGE_BATCH_ROWS = 100_000


def chunk_slices(num_rows: int) -> list[slice]:
    """Split ``num_rows`` rows into slices small enough for intermediate results to stay in CPU cache."""
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, num_rows, _CHUNK_ROWS)
    ]


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Map each value to a bin index using its feature's ``edges``. Input and output have one row per feature."""
    return np.array(
        [
            np.searchsorted(e, values, side="right")
            for e, values in zip(edges, features)
        ],
        np.uint8,
    )


@cache
def _level_split_indices(level: int) -> np.ndarray:
    """Return the indices of one level's splits within a tree: all left children first, then all right children."""
    if level == 0:
        return np.zeros(1, np.intp)
    return np.concatenate(
        [2 * _level_split_indices(level - 1) + side for side in (1, 2)]
    )


def _fill_split_masks(bit_planes: Iterable[np.ndarray], masks: np.ndarray) -> None:
    """Set ``masks[t]`` to the bitmask of ``values > t``, given the values' ``bit_planes``, least significant first.

    Each bit plane doubles the number of thresholds covered, so values are read once per bit, not once per threshold.
    No value may exceed the last row index of ``masks``.
    """
    masks[0] = 0
    for bit, plane in zip(range((len(masks) - 1).bit_length()), bit_planes):
        lower = masks[: 1 << bit]
        upper = masks[1 << bit : 2 << bit]
        np.bitwise_and(lower[: len(upper)], plane, out=upper)
        lower |= plane


def _from_bit_planes(bit_planes: np.ndarray) -> np.ndarray:
    """Convert eight bit planes to byte values by transposing each byte column's 8x8 bit matrix in place."""
    words = bit_planes.view(np.uint64)
    for shift, low_mask in (
        (1, 0x5555555555555555),
        (2, 0x3333333333333333),
        (4, 0x0F0F0F0F0F0F0F0F),
    ):
        for row in range(8):
            if not row & shift:
                delta = words[row] >> shift
                delta ^= words[row + shift]
                delta &= low_mask
                words[row + shift] ^= delta
                delta <<= shift
                words[row] ^= delta
    return bit_planes.ravel()


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Convert ``values`` to zero-padded bit planes. The transpose in :func:`_from_bit_planes` is its own inverse."""
    return _from_bit_planes(
        np.pad(values, (0, -len(values) % 64)).reshape(8, -1)
    ).reshape(8, -1)


class BinnedRows:
    """Binned rows with a precomputed bitmask for every possible split, which makes traversing many trees cheap."""

    def __init__(self, bins: np.ndarray) -> None:
        self.bins, self.count = bins, bins.shape[1]
        self._highest = bins.max(axis=1, initial=0).astype(np.intp)
        self._first = np.cumsum(self._highest + 1) - (self._highest + 1)
        is_large_batch = self.count >= _LARGE_BATCH_ROWS
        mask_bytes = (
            (self.count + 63) // 64 * 8 if is_large_batch else (self.count + 7) // 8
        )
        self._goes_right = np.empty(
            (int((self._highest + 1).sum()), mask_bytes), np.uint8
        )
        for values, offset, max_bin in zip(bins, self._first, self._highest):
            bit_planes = (
                _to_bit_planes(values)
                if is_large_batch
                else (np.packbits(values & (1 << bit)) for bit in range(8))
            )
            _fill_split_masks(
                bit_planes, self._goes_right[offset : offset + max_bin + 1]
            )

    def descend(
        self, feature: np.ndarray, threshold: np.ndarray, depth: int
    ) -> np.ndarray:
        """Traverse one tree and return each row's node index at level ``depth``, numbered from the left."""
        mask_indices = self._first[feature] + np.minimum(
            threshold, self._highest[feature]
        )
        traverse = (
            self._node_by_node
            if depth and self.count >= _LARGE_BATCH_ROWS
            else self._level_by_level
        )
        return traverse(mask_indices, depth)

    def _level_by_level(self, mask_indices: np.ndarray, depth: int) -> np.ndarray:
        node = np.zeros(self.count, np.uint8)
        # At each level, left children overwrite their parents in ``node_masks`` and right children are appended.
        node_masks = np.empty((2**depth, self._goes_right.shape[1]), np.uint8)
        node_masks[0] = 0xFF
        for level in range(depth):
            left = node_masks[: 2**level]
            right = node_masks[2**level : 2 ** (level + 1)]
            self._goes_right.take(
                mask_indices[_level_split_indices(level)],
                axis=0,
                out=right,
                mode="clip",
            )
            right &= left
            if level + 1 < depth:
                left ^= right
            node += node
            node += np.unpackbits(np.bitwise_or.reduce(right), count=self.count)
        return node

    def _node_by_node(self, mask_indices: np.ndarray, depth: int) -> np.ndarray:
        """Traverse depth-first, keeping one node's row mask per level and skipping empty branches."""
        bit_planes = np.zeros((8, self._goes_right.shape[1]), np.uint8)
        stack = [(0, depth - 1, np.full(bit_planes.shape[1], 0xFF, np.uint8))]
        while stack:
            split, bit, node_mask = stack.pop()
            right = node_mask & self._goes_right[mask_indices[split]]
            bit_planes[bit] |= right
            if bit:
                node_mask ^= right
                children = enumerate((node_mask, right), 2 * split + 1)
                stack += [
                    (child, bit - 1, mask)
                    for child, mask in children
                    if bit == 1 or mask.view(bool).any()
                ]
        return _from_bit_planes(bit_planes)[: self.count]


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored as arrays with one row per tree.

    ``feature`` and ``cut`` hold the splits in level order; a row goes right if its bin exceeds the ``cut`` threshold.
    ``value`` is each leaf's contribution on top of ``offset``, and ``cover`` is its training row count.
    """

    edges: list[np.ndarray]
    offset: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def empty(
        cls, edges: list[np.ndarray], offset: float, num_trees: int, depth: int
    ) -> Forest:
        """Allocate an untrained forest, which predicts ``offset`` until its trees are grown."""
        split_shape = (num_trees, 2**depth - 1)
        leaf_shape = (num_trees, 2**depth)
        feature = np.zeros(split_shape, np.intp)
        cut = np.full(split_shape, NO_SPLIT, np.uint8)
        return cls(
            edges,
            offset,
            feature,
            cut,
            value=np.zeros(leaf_shape),
            cover=np.zeros(leaf_shape),
        )

    @property
    def depth(self) -> int:
        return self.value.shape[1].bit_length() - 1

    @property
    def expected_output(self) -> float:
        """Mean prediction over the training rows, which is the base value for Shapley contributions."""
        return self.offset + float(
            np.average(self.value, axis=1, weights=self.cover).sum()
        )

    def nodes(self, rows: BinnedRows, tree: int, level: int) -> np.ndarray:
        return rows.descend(self.feature[tree], self.cut[tree], level)

    def sum_of(self, trees: range, rows: BinnedRows) -> np.ndarray:
        """Sum the leaf values of ``trees`` for each row, using one lookup per pair of trees."""
        total = np.zeros(rows.count)
        for start in range(0, len(trees), 2):
            first, *others = trees[start : start + 2]
            values = self.value[first]
            leaves = self.nodes(rows, first, self.depth).astype(np.uint16)
            for tree in others:
                values = np.add.outer(values, self.value[tree])
                leaves *= 2**self.depth
                leaves += self.nodes(rows, tree, self.depth)
            for chunk in chunk_slices(rows.count):
                total[chunk] += values.take(leaves[chunk], mode="wrap")
        return total

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.offset + self.sum_of(
            range(len(self.value)), BinnedRows(to_bins(features, self.edges))
        )

    def shapley_values(self, features: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values, where an absent feature follows both branches, weighted by cover.

        The probability of reaching a leaf is a product with one factor per feature on its path. The Shapley
        value of such a product is the integral of a polynomial (Owen 1972), which Gauss-Legendre quadrature
        evaluates exactly with a few points. It depends only on which features' split conditions a row satisfies,
        so it is computed once per bit pattern and looked up for each row.
        """
        bins = to_bins(features, self.edges)
        points, weights = np.polynomial.legendre.leggauss((self.depth + 1) // 2)
        contributions = np.zeros(features.shape)
        for tree, leaf in zip(*np.nonzero(self.cover)):
            path_features, cover_fractions, matches = self._path_factors(
                bins, tree, leaf
            )
            feature_bits = (1 << np.arange(len(path_features), dtype=np.uint8))[:, None]
            delta = (
                np.arange(2 ** len(path_features)) & feature_bits > 0
            ) - cover_fractions
            factors = cover_fractions + (points[:, None, None] + 1) / 2 * delta
            integral = np.einsum(
                "p,pk,pfk->fk", weights / 2, factors.prod(axis=1), delta / factors
            )
            pattern = np.bitwise_or.reduce(matches * feature_bits).astype(np.intp)
            for feature, by_pattern in zip(
                path_features, self.value[tree, leaf] * integral
            ):
                contributions[feature] += by_pattern.take(pattern)
        return contributions

    def _path_factors(
        self, bins: np.ndarray, tree: int, leaf: int
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Return the features on a leaf's path, with each one's cover fraction and mask of rows matching its splits."""
        fractions, matches = {}, {}
        node_cover = self.cover[tree]
        for level in range(self.depth):
            parent, goes_right = divmod(leaf >> (self.depth - 1 - level), 2)
            split = 2**level - 1 + parent
            feature = self.feature[tree, split]
            child_cover = node_cover.reshape(2, -1)[goes_right]
            fractions[feature] = (
                fractions.get(feature, 1.0) * child_cover.sum() / node_cover.sum()
            )
            matches[feature] = matches.get(feature, True) & (
                (bins[feature] > self.cut[tree, split]) == goes_right
            )
            node_cover = child_cover
        return (
            list(fractions),
            np.array(list(fractions.values()))[:, None],
            np.array(list(matches.values())),
        )

    def to_document(self) -> dict[str, Any]:
        """Serialize to plain lists and numbers that round-trip through JSON without loss."""
        trees = {
            name: getattr(self, name).tolist()
            for name in ("feature", "cut", "value", "cover")
        }
        return {
            "edges": [edges.tolist() for edges in self.edges],
            "offset": self.offset,
            **trees,
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Forest:
        return cls(
            edges=[np.array(edges, np.float64) for edges in document["edges"]],
            offset=document["offset"],
            feature=np.array(document["feature"], np.intp),
            cut=np.array(document["cut"], np.uint8),
            value=np.array(document["value"], np.float64),
            cover=np.array(document["cover"], np.float64),
        )
