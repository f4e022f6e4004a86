import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, get_physical_plan
from tests.llm.corpus import write_data_dir
from wattmend.llm import queries
from wattmend.llm.maxscore import InvertedIndexShard, top_k

SPARSE_VECTOR_SCHEMA = "vec_id long, vector map<string,long>"


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            vec_id: sum(w * vector.get(term, 0) for term, w in query.items())
            for vec_id, vector in candidates.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize("sizes", [{}, {"shard_postings": 400, "block_postings": 100}])
def test_sparse_signed_vectors_with_many_ties_match_brute_force(spark, sizes):
    rng = Random(1)
    vectors = {
        vec_id: {
            f"t{term}": rng.randint(-2, 3)
            for term in rng.sample(range(25), rng.randint(0, 6))
        }
        for vec_id in range(400)
    }
    df = spark.createDataFrame(vectors.items(), SPARSE_VECTOR_SCHEMA)
    result = top_k(df.where("vec_id % 7 = 0"), df, 4, **sizes)
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        {k: vectors[k] for k in range(0, 400, 7)}, vectors, 4
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Broadcast", "Cartesian")
    )


def test_non_essential_postings_are_probed_not_traversed(monkeypatch):
    terms = [
        ["rare", *"abc"] if vec_id % 100 == 0 else list("abc") for vec_id in range(5000)
    ]
    weights = [[50 if term == "rare" else 1 for term in row] for row in terms]
    shard = InvertedIndexShard(
        pa.table({"id": range(5000), "terms": terms, "weights": weights})
    )
    traversed_terms = []
    probe_sizes = []
    traverse, probe = shard._traverse, shard._probe
    monkeypatch.setattr(
        shard,
        "_traverse",
        lambda query, scores: traversed_terms.extend(query) or traverse(query, scores),
    )
    monkeypatch.setattr(
        shard,
        "_probe",
        lambda term, rows: probe_sizes.append(len(rows)) or probe(term, rows),
    )
    assert shard.search(np.arange(4), np.ones(4, np.int64), 3) == [
        (0, 53),
        (100, 53),
        (200, 53),
    ]
    assert traversed_terms == [(0, 1)] and max(probe_sizes) == 50


def test_query_drops_invalid_vectors_and_quantizes_valid_ones(spark, tmp_path):
    valid_vectors = {
        0: [0.5, -0.001],
        1: [0.25, 0.3],
        2: [0.25, 0.3],
        3: [],
        4: [-1.0, 0.0, 9.0],
        50: [0.0, 0.0],
        5: [1e6],
    }
    invalid_vectors = {
        100: None,
        150: [None, 1.0],
        6: [math.nan, 1.0],
        7: [-math.inf, 1.0],
        8: [1e30, 1.0],
    }
    vectors = valid_vectors | invalid_vectors
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    data_dir = write_data_dir(
        tmp_path,
        embeddings=pa.table({"vec_id": list(vectors), "embedding": embeddings}),
    )
    quantized = {
        vec_id: {dim: math.floor(256 * x) for dim, x in enumerate(vector)}
        for vec_id, vector in valid_vectors.items()
    }
    expected = brute_force_top_k(
        {vec_id: quantized[vec_id] for vec_id in (0, 50)}, quantized, 5
    )
    assert (
        sorted(map(tuple, queries.nearest_vectors(spark, data_dir).collect()))
        == expected
    )


def test_handles_duplicate_and_null_keys_few_candidates_and_empty_input(spark):
    rows = [
        (1, {"a": 2}, "x"),
        (1, {"a": 2}, "y"),
        (2, {"a": -3}, "z"),
        (None, {"a": 9}, None),
    ]
    df = spark.createDataFrame(rows, f"{SPARSE_VECTOR_SCHEMA}, score string")
    assert sorted(map(tuple, top_k(df, df, 5).collect())) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert sorted(map(tuple, top_k(df, df, 1, skip_own=False).collect())) == [
        (1, 1, 1, 4),
        (2, 1, 2, 9),
    ]
    assert (
        top_k(df, df.limit(0), 5).collect() == top_k(df.limit(0), df, 5).collect() == []
    )


def test_query_matches_sql(spark, small_tables):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_tables),
        queries.NEAREST_VECTORS_SQL,
        small_tables,
    )
