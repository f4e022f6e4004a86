"""Bloom filter pruning, which keeps irrelevant rows out of the shuffle for a join or deduplication.

A blocked Bloom filter (Putze, Sanders and Singler 2007) is stored as a table small enough to broadcast. It has no
false negatives, but its false positive rate grows as it fills, so it must be followed by an exact step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmend.scaling.joins import keep_newest
from wattmend.scaling.limits import max_broadcast_rows, max_task_rows
from wattmend.scaling.tasks import repartition_bounded
from wattmend.session import disable_union_output_partitioning
from wattmend.sources.scratch import stage

# A key's hash selects a block, one word in that block, and three bits in that word.
_WORDS_PER_BLOCK = 16
_WORD_INDEX_EXPR = f"int(shiftright(_hash, 40) & {_WORDS_PER_BLOCK - 1})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with at most ``size`` rows in ``blocks``. Size 0 (broadcasting disabled) matches every row."""

    keys: Sequence[str]
    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, frame: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys in ``frame``. Rows tested against it must have the same key column types."""
        return cls._of_hashes(_hashes(frame, keys), keys)

    @classmethod
    def of_repeats(
        cls, frame: DataFrame, keys: Sequence[str], row_count: int
    ) -> BloomFilter:
        """Build a filter from the duplicate keys in ``frame``, which has ``row_count`` rows. Shuffles only hashes."""
        counts = (
            repartition_bounded(_hashes(frame, keys), ["_hash"], row_count)
            .groupBy("_hash")
            .count()
        )
        return cls._of_hashes(counts.where("count > 1"), keys)

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, keys: Sequence[str]) -> BloomFilter:
        size = max_broadcast_rows(hashes.sparkSession)
        masks = hashes.selectExpr(
            f"pmod(_hash, {max(size, 1)}) AS _block",
            f"{_WORD_INDEX_EXPR} AS word",
            f"{_BIT_MASK_EXPR} AS bits",
        )
        word_exprs = ", ".join(
            f"bit_or(IF(word = {index}, bits, 0L))" for index in range(_WORDS_PER_BLOCK)
        )
        return cls(
            keys,
            masks.groupBy("_block").agg(F.expr(f"array({word_exprs}) AS _words")),
            size,
        )

    def stored(self) -> BloomFilter:
        """Materialize the filter so that multiple actions can reuse it."""
        return replace(self, blocks=stage(self.blocks, "sieve"))

    def passing(self, frame: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Rows with equal keys always get the same result."""
        return self.split(frame)[0]

    def split(self, frame: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``frame`` into possible matches and definite non-matches."""
        if not self.size:
            return frame, frame.limit(0)
        hashed = frame.withColumn("_hash", F.xxhash64(*self.keys)).withColumn(
            "_block", F.pmod("_hash", self.size)
        )
        joined = hashed.join(F.broadcast(self.blocks), "_block", "left")
        may_match = F.expr(
            f"((_words[{_WORD_INDEX_EXPR}] & ({_BIT_MASK_EXPR})) = ({_BIT_MASK_EXPR})) IS TRUE"
        )
        return joined.where(may_match).select(*frame.columns), joined.where(
            ~may_match
        ).select(*frame.columns)


def _hashes(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    return frame.select(F.xxhash64(*keys).alias("_hash"))


def split_duplicate_candidates(
    frame: DataFrame, keys: Sequence[str], *, store: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into rows whose key may be duplicated and rows whose key is definitely unique.

    A table that fits in one task is not worth splitting. Set ``store`` to materialize the filter when multiple
    actions read the results.
    """
    row_count = frame.count()
    if row_count <= max_task_rows(frame.sparkSession):
        return frame, frame.limit(0)
    disable_union_output_partitioning(frame.sparkSession)
    bloom_filter = BloomFilter.of_repeats(frame, keys, row_count)
    return (bloom_filter.stored() if store else bloom_filter).split(frame)


def drop_superseded(frame: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Apply :func:`keep_newest` to a stored table with few duplicate keys, shuffling only the duplicate candidates."""
    duplicate_candidates, unique_rows = split_duplicate_candidates(frame, keys)
    return keep_newest(duplicate_candidates, keys, version).unionByName(unique_rows)
