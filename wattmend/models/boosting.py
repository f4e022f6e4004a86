"""Squared-error gradient boosting, implemented as a short series of Spark aggregations over the training set.

Each pass builds residual histograms per tree node and feature bin, from which the best splits are selected.
Growing one level of one tree per pass, as MLlib does, takes 1,500 passes for 250 trees of depth 6. Here, trees
are pipelined in overlapping batches: each pass adds a level to every growing tree and finalizes the oldest batch.
Splits are selected on the residuals of all earlier trees, including partially grown ones, and leaf values are
fitted to their exact residuals. ``trees_in_flight=1`` gives the standard sequential algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.errors import InsufficientHistoryError
from wattmend.models.blocks import (
    Arrays,
    BlockTable,
    add_up,
    list_column_to_matrix,
    sum_over_partitions,
)
from wattmend.models.forest import (
    MAX_BINS,
    NO_SPLIT,
    BinnedRows,
    Forest,
    chunk_slices,
    to_bins,
)

# Equivalent to adding this many zero-residual rows to each leaf, which shrinks the values of small leaves.
_LEAF_L2_REGULARIZATION = 1.0
# Cap on the summed learning rate of a tree batch. Its trees are grown independently and tend to pick similar splits.
_WAVE_RATE = 0.2
# Finished trees are re-applied on every pass until this many are pending; then the stored residuals are rewritten.
_TREES_PER_REWRITE = 64
# Maximum rows processed at once. Large enough to amortize zeroing and reducing a feature bundle's histogram.
_MAX_ROWS_PER_RUN = 500_000
_COUNT_BITS = _MAX_ROWS_PER_RUN.bit_length()
# A packed 64-bit sum stores the row count in multiples of this unit and the fixed-point residual in the remainder.
_PACKED_COUNT_UNIT = 2 ** (63 - _COUNT_BITS)
# Features are bundled into a joint histogram as long as it has at most this many bin combinations.
_MAX_BUNDLE_CELLS = 2**12
# Padding after each node's histogram, to avoid the CPU cache conflicts caused by power-of-two strides.
_PADDING_CELLS = 72
# Splits are selected on fixed-point residuals, this many bits finer than the label's standard deviation.
# Integer addition is order-independent, so the trees do not depend on how the rows are partitioned.
_FIXED_POINT_BITS = 16
# Floats of this magnitude are integers, so adding it rounds a value and leaves the result in the low bits.
_ROUNDING_CONSTANT = np.float64(1.5 * 2**52)
# Number of new trees that share one root histogram. Each additional tree doubles its size.
_ROOTS_PER_TABLE = 4
# Values are first bucketed by the top 16 bits of their float32 representation (about two significant digits).
_COARSE_BITS = 16


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    By default, ``trees_in_flight`` is derived from the learning rate: batches of four at 0.05, and of one from 0.2 up.
    """

    trees: int
    depth: int
    seed: int
    learning_rate: float = 0.05
    row_sampling: float = 0.9
    feature_sampling: float = 0.9
    trees_in_flight: int | None = None
    bins: int = 64

    def __post_init__(self) -> None:
        rates_are_valid = all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_sampling, self.feature_sampling)
        )
        if not (
            self.trees >= 1
            and self.flight >= 1
            and 1 <= self.depth <= 8
            and rates_are_valid
        ):
            raise ValueError(
                f"need at least one tree, a depth from 1 to 8 and rates up to 1: {self}"
            )
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(
                f"a feature needs from 2 to {MAX_BINS} bins, not {self.bins}"
            )

    @property
    def flight(self) -> int:
        """Maximum number of trees grown concurrently."""
        if self.trees_in_flight is not None:
            return self.trees_in_flight
        return (self.depth + 1) * max(int(_WAVE_RATE / self.learning_rate), 1)

    def sampled_rows(self, tree: int, row_hash: np.ndarray) -> np.ndarray:
        """Return a mask of the rows sampled for a tree. Sampling is by key hash, so partitioning does not affect it."""
        multiplier = np.random.SeedSequence([self.seed, tree]).generate_state(1)[0] | 1
        return row_hash * multiplier <= np.uint32(self.row_sampling * (2**32 - 1))

    def sampled_features(self, tree: int, features: int) -> np.ndarray:
        sample_size = max(round(self.feature_sampling * features), 1)
        return np.sort(
            np.random.default_rng([self.seed, tree]).permutation(features)[:sample_size]
        )


@dataclass(frozen=True)
class BinnedTable:
    """Training data with binned features, reusable across any number of forest fits."""

    blocks: BlockTable
    edges: list[np.ndarray]
    mean: float
    tick: float

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        key: Sequence[str],
        bins: int,
        rows: int,
    ) -> BinnedTable:
        """Bin every row of ``df``, which must be materialized, have at most ``rows`` rows and contain no nulls."""
        edges, mean, stddev = _compute_training_stats(df, features, label, bins)

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            for batch in batches:
                binned = to_bins(
                    list_column_to_matrix(batch["_features"], len(features)), edges
                )
                row_hash = batch["hash"].to_numpy()
                # Reorder by hash: adjacent readings share bins, and back-to-back updates to one cell stall the CPU.
                hash_order = row_hash.argsort(kind="stable")
                residual = batch[label].to_numpy()[hash_order] - mean
                yield binned.take(hash_order, axis=1), residual, row_hash[
                    hash_order
                ].astype(np.uint32)

        blocks = BlockTable.pack(
            df.select(
                _features_as_array(features), label, F.xxhash64(*key).alias("hash")
            ),
            to_blocks,
            rows,
        )
        return cls(
            blocks, edges, mean, 2.0 ** (math.frexp(stddev)[1] - _FIXED_POINT_BITS)
        )


def fit_forest(table: BinnedTable, settings: BoostingSettings) -> Forest:
    """Fit a forest on all rows of ``table``, periodically materializing residuals in the current scratch scope."""
    return _run_boosting(table, settings)[0]


def fit_with_residuals(
    table: BinnedTable, settings: BoostingSettings
) -> tuple[Forest, DataFrame]:
    """Like :func:`fit_forest`, but also return each row's ``residual`` (label minus prediction).

    The DataFrame is derived from the last materialized residuals, so it must be read within the same scratch scope.
    """
    forest, blocks, pending_trees = _run_boosting(table, settings)

    def subtract_pending(stored_blocks: Iterator[Arrays]) -> Iterator[np.ndarray]:
        return (
            _subtract_trees(forest, pending_trees, _concat_blocks(batch))[1]
            for batch in _batch_blocks(stored_blocks)
        )

    return forest, blocks.to_column("residual", subtract_pending)


def _run_boosting(
    table: BinnedTable, settings: BoostingSettings
) -> tuple[Forest, BlockTable, range]:
    """Return the fitted forest, the last materialized blocks, and the trees not yet applied to their residuals."""
    forest = Forest.empty(table.edges, table.mean, settings.trees, settings.depth)
    blocks, num_applied = table.blocks, 0
    for num_finished, levels in _pass_schedule(settings):
        if num_finished - num_applied >= _TREES_PER_REWRITE:
            blocks = blocks.rewrite(
                partial(_subtract_trees, forest, range(num_applied, num_finished))
            )
            num_applied = num_finished
        boosting_pass = _BoostingPass(
            forest, settings, table.tick, range(num_applied, num_finished), levels
        )
        boosting_pass.extend_forest(*blocks.total(boosting_pass.measure))
    return forest, blocks, range(num_applied, settings.trees)


def _pass_schedule(settings: BoostingSettings) -> Iterator[tuple[int, dict[int, int]]]:
    """Yield, for each pass, the number of finished trees and the current depth of each in-flight tree."""
    batch_size = math.ceil(settings.flight / (settings.depth + 1))
    levels: dict[int, int] = {}
    num_started = 0
    while levels or num_started < settings.trees:
        num_new = min(
            batch_size, settings.trees - num_started, settings.flight - len(levels)
        )
        levels |= dict.fromkeys(range(num_started, num_started + num_new), 0)
        num_started += num_new
        yield min(levels), levels
        levels = {
            tree: level + 1 for tree, level in levels.items() if level < settings.depth
        }


def _features_as_array(features: Sequence[str]) -> Column:
    """Pack the features into one array column, which transfers to Python faster than separate columns."""
    return F.array(*(F.col(name).cast("double") for name in features)).alias(
        "_features"
    )


def _compute_training_stats(
    df: DataFrame, features: Sequence[str], label: str, bins: int
) -> tuple[list[np.ndarray], float, float]:
    """Return each feature's bin edges, based on its full value counts, and the label's mean and standard deviation."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Arrays:
        moments = np.zeros(3)
        counts = np.zeros((len(features), 2**_COARSE_BITS), np.int64)
        for batch in batches:
            labels = batch[label].to_numpy()
            moments += len(labels), labels.sum(), labels @ labels
            feature_matrix = list_column_to_matrix(
                batch["_features"], len(features)
            ).astype(np.float32)
            buckets = feature_matrix.view(np.uint32) >> (32 - _COARSE_BITS)
            for feature_counts, feature_buckets in zip(counts, buckets):
                np.add.at(feature_counts, feature_buckets, 1)
        return moments, counts

    totals = sum_over_partitions(
        df.select(_features_as_array(features), label), count_values
    )
    if not totals or not totals[0].any():
        raise InsufficientHistoryError(["there is no demand to train on"])
    (num_rows, label_sum, label_sum_sq), counts = totals
    mean = float(label_sum / num_rows)
    return (
        [_compute_bin_edges(row, bins) for row in counts],
        mean,
        math.sqrt(max(label_sum_sq / num_rows - mean * mean, 0)),
    )


def _compute_bin_edges(counts: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges spaced by the cube root of the density, which minimizes squared quantization error.

    Equal-frequency binning would place most edges among the many small sites, where they barely reduce the error.
    A quarter of the edges are still allocated by frequency, so that extreme outliers cannot take all of them.
    """
    nonempty_buckets = np.flatnonzero(counts)
    values = np.nan_to_num(
        (nonempty_buckets.astype(np.uint32) << (32 - _COARSE_BITS)).view(np.float32)
    ).astype(np.float64)
    order = np.argsort(values)
    values = values[order]
    counts = counts[nonempty_buckets][order]
    if len(values) <= bins:
        return values[1:]
    error = np.cbrt(counts[:-1] * np.diff(values) ** 2)
    cumulative_weight = np.cumsum(
        0.75 * error / error.sum() + 0.25 * counts[:-1] / counts[:-1].sum()
    )
    return np.unique(
        values[1:][np.searchsorted(cumulative_weight, np.arange(1, bins) / bins)]
    )


def _subtract_trees(forest: Forest, trees: range, block: Arrays) -> Arrays:
    bins, residual, row_hash = block
    return bins, residual - forest.sum_of(trees, BinnedRows(bins)), row_hash


def _batch_blocks(blocks: Iterator[Arrays]) -> Iterator[list[Arrays]]:
    """Group blocks into batches of at most ``_MAX_ROWS_PER_RUN`` rows, splitting any oversized block."""
    batch, num_rows = [], 0
    for block in blocks:
        for start in range(0, len(block[1]), _MAX_ROWS_PER_RUN):
            chunk = [array[..., start : start + _MAX_ROWS_PER_RUN] for array in block]
            if num_rows + len(chunk[1]) > _MAX_ROWS_PER_RUN:
                yield batch
                batch, num_rows = [], 0
            batch.append(chunk)
            num_rows += len(chunk[1])
    if batch:
        yield batch


def _concat_blocks(blocks: list[Arrays]) -> Arrays:
    return [np.concatenate(parts, axis=-1) for parts in zip(*blocks)]


def _bundle_features(
    bin_counts: Sequence[int], max_cells: int, features: Sequence[int] | None = None
) -> list[tuple[int, ...]]:
    """Greedily pack ``features`` (default: all) into bundles with at most ``max_cells`` bin combinations.

    A feature that fits no existing bundle gets its own, even if it exceeds the limit.
    """
    cells_by_bundle: dict[tuple[int, ...], int] = {}
    for feature in sorted(
        features or range(len(bin_counts)), key=bin_counts.__getitem__, reverse=True
    ):
        bundle = min(cells_by_bundle, key=cells_by_bundle.get, default=())
        if bundle and cells_by_bundle[bundle] * bin_counts[feature] <= max_cells:
            cells_by_bundle[(*bundle, feature)] = (
                cells_by_bundle.pop(bundle) * bin_counts[feature]
            )
        else:
            cells_by_bundle[(feature,)] = bin_counts[feature]
    return list(cells_by_bundle)


class _HistogramBuilder:
    """Builds histograms by node and bin, scanning the rows once per feature bundle.

    Each scan fills a joint histogram over the bundle's bins, whose marginals are the per-feature histograms.
    """

    def __init__(self, bins: np.ndarray, bin_counts: Sequence[int]) -> None:
        self._bins, self._sizes = bins, bin_counts
        self._codes: dict[tuple[int, ...], np.ndarray] = {}

    def of(
        self,
        weight: np.ndarray,
        node: np.ndarray,
        nodes: int,
        features: list[int] | None = None,
    ) -> np.ndarray:
        """Sum the integer ``weight`` by feature, node and bin, for the given ``features`` (default: all).

        Rows whose node index equals ``nodes`` are excluded.
        """
        histograms = np.zeros((len(self._sizes), nodes, max(self._sizes)), np.int64)
        codes = self._bundles(
            min(2 * len(node) // nodes, _MAX_BUNDLE_CELLS),
            set(features or range(len(self._sizes))),
        )
        widths = [self._width(bundle) for bundle in codes]
        stride = max(widths) + _PADDING_CELLS
        node_offset = np.multiply(
            node, stride, dtype=np.min_scalar_type((nodes + 1) * stride)
        )
        for (bundle, code), width in zip(codes.items(), widths):
            cells = np.zeros((nodes + 1) * stride, np.int64)
            for chunk in chunk_slices(len(node)):
                np.add.at(
                    cells,
                    (node_offset[chunk] + code[chunk]).astype(np.intp),
                    weight[chunk],
                )
            joint = cells.reshape(-1, stride)[:nodes, :width]
            for feature in bundle:
                joint = joint.reshape(nodes, self._sizes[feature], -1)
                histograms[feature, :, : self._sizes[feature]] = np.einsum(
                    "nbr->nb", joint
                )
                joint = np.einsum("nbr->nr", joint)
        return histograms[features] if features else histograms

    def _bundles(
        self, max_cells: int, features: set[int]
    ) -> dict[tuple[int, ...], np.ndarray]:
        """Return each row's joint bin code per bundle.

        Well-filled bundles are cached for later trees; only the remaining features are rebundled.
        """
        codes = {}
        for bundle in _bundle_features(self._sizes, max_cells):
            if features.issuperset(bundle) and 2 * self._width(bundle) > max_cells:
                if bundle not in self._codes:
                    self._codes[bundle] = self._code(bundle)
                codes[bundle] = self._codes[bundle]
        if remaining := sorted(features.difference(*codes)):
            codes |= {
                bundle: self._code(bundle)
                for bundle in _bundle_features(self._sizes, max_cells, remaining)
            }
        return codes

    def _width(self, bundle: tuple[int, ...]) -> int:
        return math.prod(self._sizes[feature] for feature in bundle)

    def _code(self, bundle: tuple[int, ...]) -> np.ndarray:
        code = self._bins[bundle[0]].astype(np.uint16)
        for feature in bundle[1:]:
            code *= self._sizes[feature]
            code += self._bins[feature]
        return code


def _weighted_crosstab(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    shape: tuple[int, int],
    weight: np.ndarray | int,
) -> np.ndarray:
    """Return a 2D table of ``weight`` summed by ``row_idx`` and ``col_idx``."""
    weight = np.broadcast_to(weight, row_idx.shape)
    table = np.zeros(math.prod(shape), weight.dtype)
    for chunk in chunk_slices(len(row_idx)):
        flat_idx = (
            np.multiply(row_idx[chunk], shape[1], dtype=np.min_scalar_type(len(table)))
            + col_idx[chunk]
        )
        np.add.at(table, flat_idx.astype(np.intp), weight[chunk])
    return table.reshape(shape)


@dataclass(frozen=True)
class _BoostingPass:
    """One aggregation pass over the blocks. ``pending`` trees are finished but not yet applied to the stored residuals.

    While a tree is growing, its row of ``forest.value`` starts with provisional values for its deepest nodes.
    """

    forest: Forest
    settings: BoostingSettings
    tick: float
    pending: range
    levels: dict[int, int]

    @cached_property
    def growing(self) -> dict[int, np.ndarray]:
        """The trees that gain a level in this pass, mapped to their candidate split features."""
        trees = [
            tree for tree, level in self.levels.items() if level < self.settings.depth
        ]
        return {
            tree: self.settings.sampled_features(tree, len(self.forest.edges))
            for tree in trees
        }

    @cached_property
    def bins(self) -> int:
        return 1 + max(map(len, self.forest.edges))

    @property
    def finishing(self) -> list[int]:
        return [
            tree for tree, level in self.levels.items() if level == self.settings.depth
        ]

    def measure(self, blocks: Iterator[Arrays]) -> Arrays:
        """Compute one task's partial aggregates for :meth:`extend_forest`."""
        return add_up(self._measure_runs(blocks))

    def _measure_runs(self, blocks: Iterator[Arrays]) -> Iterator[Arrays]:
        for bins, residual, row_hash in map(_concat_blocks, _batch_blocks(blocks)):
            rows = BinnedRows(bins)
            residual -= self.forest.sum_of(self.pending, rows)
            leaves = {
                tree: self.forest.nodes(rows, tree, self.settings.depth)
                for tree in self.finishing
            }
            yield *self._leaf_sums(leaves, residual, row_hash), *self._histograms(
                rows, leaves, residual, row_hash
            )

    def _histograms(
        self,
        rows: BinnedRows,
        leaves: dict[int, np.ndarray],
        residual: np.ndarray,
        row_hash: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each growing tree's fixed-point residual sums and counts of sampled rows, by feature, node and bin.

        Each row's weight packs its fixed-point residual with a large count unit, so a single sum produces both.
        If the residuals are too large to pack into 64 bits, they are summed separately from the counts.
        """
        builder = _HistogramBuilder(
            rows.bins, [len(edges) + 1 for edges in self.forest.edges]
        )
        scaled_residual = residual / self.tick
        weight = np.empty(rows.count, np.int64)
        max_update = (
            np.abs(self.forest.value[list(self.levels)]).max(axis=1).sum() / self.tick
        )
        can_pack = (
            np.abs(scaled_residual).sum() + rows.count * (max_update + 1)
            < _PACKED_COUNT_UNIT // 2
        )

        def compute_sums_and_counts(
            node: np.ndarray, nodes: int, features: list[int] | None = None
        ) -> np.ndarray:
            aggregate = partial(builder.of, node=node, nodes=nodes, features=features)
            if not can_pack:
                return np.array(
                    [
                        aggregate(np.rint(scaled_residual).astype(np.int64)),
                        aggregate(np.ones_like(weight)),
                    ]
                )
            for chunk in chunk_slices(rows.count):
                np.add(
                    (scaled_residual[chunk] + _ROUNDING_CONSTANT).view(np.int64),
                    _PACKED_COUNT_UNIT - _ROUNDING_CONSTANT.view(np.int64),
                    out=weight[chunk],
                )
            packed_sums = aggregate(weight)
            counts = (packed_sums + _PACKED_COUNT_UNIT // 2) // _PACKED_COUNT_UNIT
            return np.array([packed_sums - counts * _PACKED_COUNT_UNIT, counts])

        started_trees = {tree: level for tree, level in self.levels.items() if level}
        for tree, level in started_trees.items():
            node = (
                leaves[tree] if tree in leaves else self.forest.nodes(rows, tree, level)
            )
            if tree in self.growing:
                features = self.growing[tree].tolist()
                masked_node = np.maximum(
                    node, self._unseen(tree, row_hash) * np.uint8(2**level)
                )
                yield compute_sums_and_counts(
                    masked_node, 2**level, features
                ).reshape(2, len(features), -1)
            scaled_values = self.forest.value[tree] / self.tick
            for chunk in chunk_slices(rows.count):
                scaled_residual[chunk] -= scaled_values.take(node[chunk], mode="wrap")

        # New trees come last and use the same residuals, so several share one histogram keyed by out-of-bag bitmask.
        new_trees = [tree for tree in self.levels if tree not in started_trees]
        for start in range(0, len(new_trees), _ROOTS_PER_TABLE):
            trees = new_trees[start : start + _ROOTS_PER_TABLE]
            out_of_bag_bits = sum(
                self._unseen(tree, row_hash) * np.uint8(2**bit)
                for bit, tree in enumerate(trees)
            )
            histogram = compute_sums_and_counts(out_of_bag_bits, 2 ** len(trees))
            for bit, tree in enumerate(trees):
                is_sampled = np.arange(2 ** len(trees)) & 2**bit == 0
                yield histogram[:, :, is_sampled].sum(axis=2)[:, self.growing[tree]]

    def _leaf_sums(
        self, leaves: dict[int, np.ndarray], residual: np.ndarray, row_hash: np.ndarray
    ) -> Arrays:
        """Return per-leaf statistics for the finishing trees, and the row overlap between each pair of trees' leaves.

        The statistics are the sampled residual sum, the sampled row count and the total row count.
        """
        num_leaves = 2**self.settings.depth
        totals, overlaps, earlier_leaves = [], [], []
        for tree, leaf in leaves.items():
            out_of_bag = self._unseen(tree, row_hash)
            # Offset out-of-bag rows into a second set of leaves.
            offset_leaf = out_of_bag * np.uint16(num_leaves) + leaf
            crosstabs = [
                _weighted_crosstab(
                    offset_leaf, earlier, (2 * num_leaves, num_leaves), 1
                )
                for earlier in earlier_leaves
            ]
            counts = (
                crosstabs[0].sum(axis=1).reshape(2, num_leaves)
                if crosstabs
                else _weighted_crosstab(out_of_bag, leaf, (2, num_leaves), 1)
            )
            totals.append(
                [
                    _weighted_crosstab(out_of_bag, leaf, (2, num_leaves), residual)[0],
                    counts[0],
                    counts.sum(axis=0),
                ]
            )
            overlaps += [table[:num_leaves].ravel() for table in crosstabs]
            earlier_leaves.append(leaf)
        return np.array(totals), np.array(overlaps, np.float32)

    def _unseen(self, tree: int, row_hash: np.ndarray) -> np.ndarray:
        return (~self.settings.sampled_rows(tree, row_hash)).view(np.uint8)

    def extend_forest(
        self, leaf_totals: np.ndarray, overlaps: np.ndarray, *histograms: np.ndarray
    ) -> None:
        """Update the forest in place with the new leaf values and splits.

        Trees that finish in the same pass were aggregated on the same residuals. The leaf overlap counts
        are used to subtract each earlier tree's contribution from the residual sums of the later ones.
        """
        forest, overlap_iter = self.forest, iter(overlaps)
        for i, (tree, (residual, counts, cover)) in enumerate(
            zip(self.finishing, leaf_totals)
        ):
            for earlier_tree in self.finishing[:i]:
                residual = (
                    residual
                    - next(overlap_iter).reshape(len(counts), -1)
                    @ forest.value[earlier_tree]
                )
            forest.value[tree] = (
                self.settings.learning_rate
                * residual
                / (counts + _LEAF_L2_REGULARIZATION)
            )
            forest.cover[tree] = cover

        for (tree, features), histogram in zip(self.growing.items(), histograms):
            num_nodes = 2 ** self.levels[tree]
            by_node = histogram.reshape(
                2, len(features), num_nodes, self.bins
            ).swapaxes(1, 2)
            best_feature, threshold = _find_best_splits(by_node)
            forest.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = features[
                best_feature
            ]
            forest.cut[tree, num_nodes - 1 : 2 * num_nodes - 1] = threshold

            best_histogram, goes_right = (
                by_node[:, np.arange(num_nodes), best_feature],
                np.arange(self.bins) > threshold[:, None],
            )
            scaled_sums, counts = np.stack(
                [
                    (best_histogram * side).sum(axis=-1)
                    for side in (~goes_right, goes_right)
                ],
                axis=-1,
            )
            # Discount the rate, because earlier trees in the same batch will fit part of the same residuals.
            num_earlier = sum(
                other < tree and level == self.levels[tree]
                for other, level in self.levels.items()
            )
            rate = (
                self.settings.learning_rate
                * (1 - self.settings.learning_rate) ** num_earlier
            )
            forest.value[tree, : 2 * num_nodes] = (
                rate * self.tick * scaled_sums / (counts + _LEAF_L2_REGULARIZATION)
            ).ravel()


def _find_best_splits(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold that most reduce squared error at each node.

    ``histogram`` holds residual sums and row counts by node, feature and bin.
    """

    def score(residual: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return residual**2 / (rows + _LEAF_L2_REGULARIZATION)

    left = histogram.cumsum(axis=-1, dtype=np.float64)
    parent = left[..., -1:]
    right = parent - left
    is_valid = (left[1] > 0) & (right[1] > 0)
    gain = np.where(is_valid, score(*left) + score(*right) - score(*parent), 0).reshape(
        len(is_valid), -1
    )
    feature, threshold = np.divmod(gain.argmax(axis=1), histogram.shape[-1])
    return feature, np.where(gain.max(axis=1) > 0, threshold, NO_SPLIT)
