from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_sorted_by_id,
    write_data_dir,
    make_document_table,
    documents,
    generate_text,
)
from tests.sessions import create_session
from wattmend.llm import queries
from wattmend.llm.components import connected_components
from wattmend.llm.pigeonring import build_chains, find_hamming_edges
from wattmend.llm.simhash import SimHash


def plain_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with broadcast joins disabled and Arrow batches limited to a few rows."""
    session = create_session(spark, "salted")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    return session


def test_query_matches_brute_force(spark, tmp_path):
    rng = Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        *["the same text again"] * 60,
        "a b a b a b",
        generate_text(Random(1), 10_000),
    ]
    for _ in range(4):
        words = generate_text(rng, 300).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = reference_connected_components(edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 2
        for doc_id, root in roots.items()
    )
    rows = collect_sorted_by_id(
        queries.simhash_groups(
            spark, write_data_dir(tmp_path, documents=make_document_table(texts))
        )
    )
    assert list(map(tuple, rows)) == [
        (doc_id, f"{bits:016x}", roots.get(doc_id, doc_id))
        for doc_id, bits in enumerate(fingerprints)
    ]


@pytest.mark.parametrize("agreed", [0, 0xFFFF_FFFF_0000_0FFF, 2**64 - 16])
@pytest.mark.parametrize("most", [1, 2, 3])
def test_every_difference_at_max_distance_has_a_viable_chain(agreed, most):
    chains = build_chains(agreed, most)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    for difference in map(sum, combinations(free_bits, most)):
        assert any(
            all(
                (difference & mask).bit_count() <= budget
                for mask, budget in zip([key, *masks], [0, *budgets])
            )
            for key, masks, budgets in chains
        )


@pytest.mark.parametrize(("most", "max_bucket"), [(0, 256), (2, 40), (3, 200)])
def test_splitting_oversized_buckets_preserves_connected_components(
    scattered, most, max_bucket
):
    rng, fingerprints = Random(14), set()
    for center in (0, -1, rng.getrandbits(63)):
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 4)))
            for _ in range(500)
        }
    df = scattered.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = [tuple(edge) for edge in find_hamming_edges(df, most, max_bucket).collect()]
    assert reference_connected_components(edges) == reference_connected_components(
        [p for p in combinations(fingerprints, 2) if hamming_distance(*p) <= most]
    )


def test_connected_components_of_path_star_and_clique(scattered):
    nodes = Random(15).sample(range(-500, 500), 120)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[61:110]),
        *combinations(nodes[110:], 2),
    ]
    components_df = connected_components(
        scattered.createDataFrame([*edges, *edges[:9], (900, 900)], "a long, b long")
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        reference_connected_components(edges).items()
    )


def test_deduplicate_keeps_one_row_per_group(scattered):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (9, "A  b c D"),
        (None, "a b c d"),
        (5, "other"),
    ]
    ids, texts = map(
        list, zip(*rows, (None, "alone"), (None, "alone"), (8, None), (7, " "))
    )
    docs = documents(scattered, texts, ids).withColumns(
        dict.fromkeys(["fingerprint", "row", "count"], F.lit("mine"))
    )
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (" ", 7, "mine"),
        ("a b c d", 5, "mine"),
        ("alone", None, "mine"),
        ("other", 5, "mine"),
    ]
    assert (
        sorted(
            (row.text, row.doc_id, row.fingerprint) for row in deduplicated_df.collect()
        )
        == expected
    )


def test_empty_input_has_no_groups(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []
