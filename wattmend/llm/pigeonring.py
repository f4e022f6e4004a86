"""Link 64-bit fingerprints within a Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, the ring has a start position
from which every chain of l consecutive segments differs in at most l * d / m bits. With m = 2d + 1, the first two
segments must match exactly, so they serve as a bucket key. The longer chains prune candidate pairs within a bucket,
and only the remaining pairs get the full Hamming distance check.

Fingerprints in a bucket can differ only outside its key, so an oversized bucket is split recursively with a new ring
over the remaining bits. No edges are lost, and the size of the buckets that a task compares stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.llm.arrays import find_run_offsets
from wattmend.llm.components import EDGE_SCHEMA, compute_star_edges
from wattmend.scaling.joins import look_up
from wattmend.sources.scratch import stage

_BUCKET_KEYS = ["chain", "bucket"]


class Chain(NamedTuple):
    """One ring start position: the bucket key mask, plus masks of increasingly long chains and their distance limits."""

    key: int
    masks: list[int]
    budgets: list[int]


def build_chains(fixed_mask: int, distance: int) -> list[Chain]:
    """Build one chain per start position on the ring over the bits outside ``fixed_mask``."""
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    num_segments = 2 * distance + 1
    ring = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // num_segments : len(free_bits)
                * (i + 1)
                // num_segments
            ]
        )
        for i in range(num_segments)
    ]
    budgets = [
        length * distance // num_segments for length in range(1, num_segments + 1)
    ]
    prefixes = (
        list(accumulate(ring[start:] + ring[:start])) for start in range(num_segments)
    )
    return [
        Chain(fixed_mask | masks[1], masks[2:-1], budgets[2:-1]) for masks in prefixes
    ]


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values within ``distance``, directly or transitively.

    The edges form the same connected components as an all-pairs comparison. A bucket with more than
    ``max_bucket_size`` fingerprints is split, unless it has fewer free bits than a ring has segments.
    """
    if distance == 0:
        return fingerprints.selectExpr(
            "fingerprint AS node", "fingerprint AS root"
        ).limit(0)
    split_threshold = max(max_bucket_size, 4**distance)
    chains, chains_to_split, finalized_dfs = [Chain(0, [], [])], [0], []
    pending_df = fingerprints.select("fingerprint", F.lit(0).alias("chain"))
    while True:
        map_entries = [
            f"{parent_id}, array({', '.join(_extend_chains(chains, parent_id, distance))})"
            for parent_id in chains_to_split
        ]
        exploded_df = pending_df.selectExpr(
            "fingerprint",
            f"inline(map({', '.join(map_entries)})[chain]) AS (chain, key)",
        )
        bucketed_df = exploded_df.selectExpr(
            "chain", "fingerprint & key AS bucket", "fingerprint"
        )
        oversized_df = stage(
            bucketed_df.groupBy(*_BUCKET_KEYS)
            .count()
            .where(F.col("count") > split_threshold)
            .drop("count"),
            "buckets",
        )
        chains_to_split = dict(oversized_df.groupBy("chain").count().collect())
        if not chains_to_split:
            return _compare_within_buckets(
                reduce(DataFrame.unionByName, finalized_dfs, bucketed_df),
                chains,
                distance,
            )
        join_options = {
            "table_rows": sum(chains_to_split.values()),
            "spread_by": "fingerprint",
        }
        finalized_dfs.append(
            look_up(
                bucketed_df, oversized_df, _BUCKET_KEYS, how="left_anti", **join_options
            )
        )
        pending_df = stage(
            look_up(
                bucketed_df, oversized_df, _BUCKET_KEYS, how="left_semi", **join_options
            ),
            "crowded-fingerprints",
        )


def _extend_chains(chains: list[Chain], parent_id: int, distance: int) -> Iterator[str]:
    """Append the chains that split a bucket of chain ``parent_id``, yielding each one's ID and key as a SQL struct."""
    for chain in build_chains(chains[parent_id].key, distance):
        chains.append(chain)
        yield f"struct({len(chains) - 1}, {np.uint64(chain.key).view(np.int64)}L)"


def _compare_within_buckets(
    bucketed_df: DataFrame, chains: list[Chain], distance: int
) -> DataFrame:
    masks = np.array([chain.masks for chain in chains[1:]], np.uint64).T
    budgets = chains[1].budgets

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        chain_ids, bucket_keys, signed_hashes = (
            column.to_numpy() for column in batch.columns
        )
        hashes = signed_hashes.view(np.uint64)
        offsets = find_run_offsets(chain_ids, bucket_keys)
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        active_rows, pairs = np.arange(len(hashes)), []
        for gap in count(1):
            left = active_rows = active_rows[
                active_rows + gap < bucket_ends[active_rows]
            ]
            diff_bits = hashes[left] ^ hashes[left + gap]
            for mask, budget in zip(masks, budgets):
                within_budget = (
                    np.bitwise_count(diff_bits & mask[chain_ids[left] - 1]) <= budget
                )
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= distance]
            pairs.append(signed_hashes[np.stack([left, left + gap])])
            if not len(active_rows):
                return compute_star_edges(*np.concatenate(pairs, axis=1))

    sorted_df = (
        bucketed_df.select(*_BUCKET_KEYS, "fingerprint")
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    return sorted_df.mapInArrow(
        lambda batches: map(find_edges, _rebatch_by_bucket(batches)), EDGE_SCHEMA
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-split sorted batches so that no bucket spans a batch boundary."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = find_run_offsets(
            rows["chain"].to_numpy(), rows["bucket"].to_numpy()
        )[-2]
        pending = [rows[last_bucket_start:]]
        yield rows[:last_bucket_start]
    yield from pending
