"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated first so that heavily repeated texts do not cause skew. Only distinct fingerprints are
compared, and only those in groups of more than one row are joined back to the documents.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattmend.llm.columns import sanitize_text, temp_column_name, with_computed_columns
from wattmend.llm.components import connected_components
from wattmend.llm.pigeonring import find_hamming_edges
from wattmend.scaling.joins import look_up
from wattmend.scaling.limits import max_broadcast_rows
from wattmend.sources.scratch import stage

_MAX_SUPPORTED_DISTANCE = 7
_HASH_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimHash:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A fingerprint bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null and blank texts have fingerprint 0, which is matched like any other. ``max_bucket`` limits
    how many fingerprints are compared pairwise and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_bucket: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance <= _MAX_SUPPORTED_DISTANCE
        ):
            raise ValueError(
                f"shingles need a word, and the distance must be 0 to {_MAX_SUPPORTED_DISTANCE} bits"
            )

    def with_fingerprints(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``fingerprint`` column containing the 64-bit SimHash as a signed long."""
        fingerprint_fn = partial(
            _compute_fingerprints, shingle_words=self.shingle_words, seed=self.seed
        )
        return with_computed_columns(
            docs, "fingerprint long", lambda: fingerprint_fn, sanitize_text(text_col)
        )

    def groups(
        self, docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's key, ``fingerprint`` and ``component_id`` (the smallest key in its group).

        Duplicate rows are preserved. Rows with null keys are grouped normally; a group with only null keys has a null
        ``component_id``.
        """
        grouped_df = self._with_leaders(docs, key_col, text_col)
        return grouped_df.select(
            F.col("row.key").alias(key_col),
            "fingerprint",
            F.col("leader.key").alias("component_id"),
        )

    def deduplicate(
        self, docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Keep exactly one full row per group: the row with the smallest key, even if it has exact duplicates.

        Null keys sort last, and ties are broken by a hash of the text.
        """
        row_key_col = temp_column_name()
        is_leader_col = temp_column_name()
        grouped_df = self._with_leaders(docs, key_col, text_col)
        counts_df = grouped_df.groupBy(
            F.col("row").alias(row_key_col), F.expr("row = leader").alias(is_leader_col)
        ).count()
        duplicates_df = stage(
            counts_df.where(~F.col(is_leader_col) | (F.col("count") > 1)).drop("count"),
            "duplicates",
        )
        num_duplicates, num_duplicate_leaders = duplicates_df.agg(
            F.count("*"), F.count_if(is_leader_col)
        ).first()
        if num_duplicates <= max_broadcast_rows(docs.sparkSession):
            duplicates_df = F.broadcast(duplicates_df)

        keyed_df = docs.withColumn(row_key_col, _build_row_key(key_col, text_col))
        deduped_df = keyed_df.join(duplicates_df, row_key_col, "left_anti")
        if num_duplicate_leaders:
            deduped_df = deduped_df.union(
                keyed_df.join(
                    duplicates_df.where(is_leader_col), row_key_col, "left_semi"
                ).dropDuplicates([row_key_col])
            )
        return deduped_df.drop(row_key_col)

    def _with_leaders(self, docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Return each document's ``row`` key, ``fingerprint`` and ``leader`` (the smallest row key in its group)."""
        keyed_df = docs.select(
            _build_row_key(key_col, text_col).alias("row"),
            F.col(text_col).alias("text"),
        )
        indexed_df = (
            self.with_fingerprints(keyed_df)
            .drop("text")
            .withColumn("serial", F.monotonically_increasing_id())
        )
        fingerprints_df = stage(indexed_df, "fingerprints")
        counts_df = fingerprints_df.groupBy("fingerprint").agg(
            F.expr("min(row) AS first"), F.expr("count(*) AS copies")
        )
        distinct_df = stage(counts_df, "distinct-fingerprints")

        components_df = connected_components(
            find_hamming_edges(distinct_df, self.max_distance, self.max_bucket)
        )
        with_root_df = distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        duplicates_df = with_root_df.where("root IS NOT NULL OR copies > 1").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        members_df = stage(duplicates_df, "grouped-fingerprints")
        num_members = members_df.count()
        leaders_df = members_df.groupBy("root").agg(F.expr("min(first) AS leader"))
        lookup_df = look_up(
            members_df.drop("first", "copies"),
            leaders_df,
            ["root"],
            table_rows=num_members,
            spread_by="fingerprint",
        )
        joined_df = look_up(
            fingerprints_df,
            lookup_df.drop("root"),
            ["fingerprint"],
            table_rows=num_members,
            spread_by="serial",
        )
        return joined_df.withColumn("leader", F.coalesce("leader", "row"))


def _compute_fingerprints(
    texts: pa.Array, shingle_words: int, seed: int
) -> list[np.ndarray]:
    bits = np.zeros((len(texts), 64), bool)
    for row_idx, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted_words = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(seed)),
            np.uint64,
        )
        batches = (
            hashes[i : i + _HASH_BATCH_SIZE].view(np.uint8)
            for i in range(0, len(hashes), _HASH_BATCH_SIZE)
        )
        bit_counts = sum(
            np.unpackbits(batch).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
            for batch in batches
        )
        bits[row_idx] = bit_counts > len(hashes) // 2
    return [np.packbits(bits).view(np.int64)]


def _build_row_key(key_col: str, text_col: str) -> Column:
    """Build a struct that identifies a row by key and text hash, and sorts by key with nulls last."""
    return F.struct(
        F.isnull(key_col).alias("keyless"),
        F.col(key_col).alias("key"),
        F.xxhash64(text_col).alias("text_hash"),
    )
