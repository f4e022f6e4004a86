"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

A vector is a map from terms of any atomic type to integer weights, which may be negative; a missing term has weight
0. Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, so neither side is
broadcast. Each task indexes one shard and runs one query block against it. The per-shard results are then merged.
"""

from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmend.llm.arrays import lengths_to_offsets
from wattmend.session import run_in_parallel
from wattmend.sources.scratch import stage

# The inner product of two vectors with squared norms below this limit cannot overflow 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_SEED_TERM_FRACTION = 0.25
_SEEDS_PER_RESULT = 8


def quantize_vector(vector: Column, scale: float) -> Column:
    """Convert a dense vector to a map from index to ``floor(scale * x)``, or null if any ``x`` is null or non-finite."""
    weights = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite,
        F.map_from_arrays(F.transform(vector, lambda _, position: position), weights),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
    shard_postings: int = 2_000_000,
    block_postings: int = 250_000,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id``, ``rank``, ``key`` and ``score``.

    Both inputs need an integer ``key`` and a ``vector``; other columns are ignored. Ties go to the smaller key,
    and a candidate that shares no term with the query scores 0. ``skip_own`` excludes self-matches by key.
    ``shard_postings`` and ``block_postings`` control task size and do not affect the result.

    A row is dropped if its key, its vector or any weight is null, or if its norm is large enough (about 3e9) for
    a score to overflow. Rows are deduplicated by key, keeping the vector that sorts last.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    (query_df, query_size), (candidate_df, candidate_size) = run_in_parallel(
        spark,
        lambda: _prepare_vectors(queries, key, vector),
        lambda: _prepare_vectors(candidates, key, vector),
    )
    num_blocks = max(1, ceil(query_size / block_postings))
    num_shards = max(
        ceil(candidate_size / shard_postings),
        ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )

    def replicate_to_cells(
        df: DataFrame, num_partitions: int, cell_expr: str, num_replicas: int
    ):
        partition_id = F.pmod(F.xxhash64("id"), num_partitions).alias("part")
        replicated_df = df.select(
            "*",
            partition_id,
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("other"),
        )
        cell_df = replicated_df.select(
            *df.columns, F.expr(cell_expr).cast("int").alias("cell")
        )
        return cell_df.repartitionById(num_shards * num_blocks, "cell").groupBy("cell")

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = (
            InvertedIndexShard(shard).answer(block, k, skip_own)
            if len(block) and len(shard)
            else []
        )
        return pa.table(
            list(np.array(hits, np.int64).reshape(-1, 3).T), ["query_id", "id", "score"]
        )

    query_cells = replicate_to_cells(
        query_df, num_blocks, f"other * {num_blocks} + part", num_shards
    )
    shard_cells = replicate_to_cells(
        candidate_df, num_shards, f"part * {num_blocks} + other", num_blocks
    )
    hits_df = query_cells.cogroup(shard_cells).applyInArrow(
        search_cell, "query_id long, id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    top_k_df = hits_df.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k_df.select("query_id", "rank", F.col("id").alias(key), "score")


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """Drop invalid vectors, deduplicate by key, and return the staged result with its size (rows plus postings)."""
    entries = F.struct(
        F.map_keys(vector).alias("terms"),
        F.map_values(vector).cast("array<long>").alias("weights"),
    )
    squared_norm = F.aggregate(
        "entries.weights", F.lit(0.0), lambda acc, weight: acc + F.pow(weight, 2)
    )
    entries_df = df.select(
        F.col(key).cast("long").alias("id"), entries.alias("entries")
    )
    valid_df = entries_df.where(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    staged_df = stage(
        valid_df.groupBy("id")
        .agg(F.max("entries").alias("entries"))
        .select("id", "entries.*"),
        "vectors",
    )
    return staged_df, staged_df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0


class InvertedIndexShard:
    """An inverted index storing each term's posting list in ascending ID order, with weights and weight bounds."""

    def __init__(self, vectors: pa.Table) -> None:
        vectors = vectors.sort_by("id")
        terms = vectors["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        sort_order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        self.ids = vectors["id"].to_numpy()
        self.terms = encoded.dictionary
        self.offsets = lengths_to_offsets(
            np.bincount(encoded.indices.to_numpy())
        ).tolist()
        self.rows = pc.list_parent_indices(terms).to_numpy()[sort_order]
        self.weights = pc.list_flatten(vectors["weights"]).to_numpy()[sort_order]
        self.highest = np.maximum.reduceat(self.weights, self.offsets[:-1]).clip(min=0)
        self.lowest = np.minimum.reduceat(self.weights, self.offsets[:-1]).clip(max=0)

    def answer(
        self, queries: pa.Table, k: int, skip_own: bool
    ) -> list[tuple[int, int, int]]:
        """Return the query ID, candidate ID and score of each query's top ``k`` hits in this shard."""
        terms = (
            pc.index_in(pc.list_flatten(queries["terms"]), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        query_weights = pc.list_flatten(queries["weights"]).to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(queries["terms"]).to_numpy())
        results = []
        for query_id, (start, stop) in zip(
            queries["id"].to_pylist(), pairwise(offsets)
        ):
            known_indices = start + np.flatnonzero(terms[start:stop] >= 0)
            top_hits = self.search(
                terms[known_indices], query_weights[known_indices], k + skip_own
            )
            results += [
                (query_id, *hit)
                for hit in top_hits
                if not (skip_own and hit[0] == query_id)
            ][:k]
        return results

    def search(
        self, terms: np.ndarray, query_weights: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return the IDs and scores of the top ``k`` rows in descending score order.

        Terms are processed by descending upper bound. The top rows after the first few terms are fully scored, giving
        a threshold that at least ``k`` rows reach. Trailing terms whose bounds sum to less than the threshold are
        non-essential: no row can reach it on those terms alone, so they are only probed for rows that can still qualify.
        """
        k = min(k, len(self.ids))
        upper_bounds = np.maximum(
            query_weights * self.highest[terms], query_weights * self.lowest[terms]
        )
        sort_order = np.argsort(-upper_bounds)
        query = list(
            zip(terms[sort_order].tolist(), query_weights[sort_order].tolist())
        )
        suffix_bounds = [
            *accumulate(reversed(upper_bounds[sort_order].tolist()), initial=0)
        ][::-1]

        scores = np.zeros(len(self.ids), np.int64)
        num_seed_terms = ceil(_SEED_TERM_FRACTION * len(query))
        self._traverse(query[:num_seed_terms], scores)
        num_seeds = min(_SEEDS_PER_RESULT * k, len(scores))
        seed_rows = np.argpartition(scores, -num_seeds)[-num_seeds:]
        seed_scores = sum(
            (
                query_weight * self._probe(term, seed_rows)
                for term, query_weight in query[num_seed_terms:]
            ),
            scores[seed_rows],
        )
        threshold = int(np.sort(seed_scores)[-k])

        num_essential = max(
            num_seed_terms, sum(bound >= threshold for bound in suffix_bounds[:-1])
        )
        self._traverse(query[num_seed_terms:num_essential], scores)
        rows = np.flatnonzero(scores >= threshold - suffix_bounds[num_essential])
        scores = scores[rows]
        for (term, query_weight), remaining_bound in zip(
            query[num_essential:], suffix_bounds[num_essential + 1 :]
        ):
            scores += query_weight * self._probe(term, rows)
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[competitive]
            scores = scores[competitive]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return list(
            zip(self.ids[rows[top_indices]].tolist(), scores[top_indices].tolist())
        )

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        start, stop = self.offsets[term : term + 2]
        return self.rows[start:stop], self.weights[start:stop]

    def _traverse(self, query: list[tuple[int, int]], scores: np.ndarray) -> None:
        for term, query_weight in query:
            rows, weights = self._postings(term)
            scores[slice(None) if len(rows) == len(scores) else rows] += (
                query_weight * weights
            )

    def _probe(self, term: int, target_rows: np.ndarray) -> np.ndarray:
        rows, weights = self._postings(term)
        if len(rows) == len(self.ids):
            return weights[target_rows]
        positions = np.searchsorted(rows[:-1], target_rows)
        return np.where(rows[positions] == target_rows, weights[positions], 0)
