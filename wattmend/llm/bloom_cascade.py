"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter contains the member keys. The second contains the first filter's false positives from the universe,
the third contains the members that pass the second, and so on until a filter has no false positives. A key in the
universe is a member if and only if it passes an odd number of consecutive filters, starting from the first. Only
built-in SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import ceil, log, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmend.sources.scratch import stage

# Caps each filter's false positive rate at about 1 in 2**8, limiting the cascade depth and the jobs that build it.
_MIN_HASHES = 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored in signed 64-bit ``words``. Each key sets ``hashes`` bits, which vary with ``seed``."""

    seed: int
    hashes: int
    words: list[int] = field(repr=False)

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, hashes: int, seed: int
    ) -> BloomFilter:
        """Build a filter from ``num_keys`` distinct ``key`` values. Bits are combined map-side before the shuffle."""
        bloom = cls(seed, hashes, [0] * ceil(num_keys * hashes / log(2) / 64))
        bit_positions = F.transform(
            bloom._turns, lambda hash_index: bloom._bit(F.col("key"), hash_index)
        )
        bits_df = keys_df.select(F.explode(bit_positions).alias("bit"))
        for word_index, word in (
            bits_df.groupBy(F.expr("bit div 64"))
            .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
            .collect()
        ):
            bloom.words[word_index] = word
        return bloom

    def might_hold(self, key: Column) -> Column:
        """Return whether ``key`` might be in the filter. False positives are possible; false negatives are not."""
        # A string literal sends the words to the JVM in one call. The optimizer constant-folds it into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = self._bit(key, hash_index)
            return (
                F.getbit(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    (bit % 64).cast("int"),
                )
                == 1
            )

        return F.forall(self._turns, is_bit_set)

    @property
    def _turns(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _bit(self, key: Column, hash_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_index, key), 64 * len(self.words)
        )


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. It uses a few dozen bits per member and grows logarithmically with the universe size."""

    levels: list[BloomFilter]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        universe_size: int,
        hashes: int | None = None,
    ) -> BloomCascade:
        """Build a cascade that separates ``members_df`` from the rest of ``universe_df``.

        Both inputs need a non-null ``key`` column, which may contain duplicates. ``universe_size`` is the estimated
        distinct key count, and the universe is scanned once. ``hashes`` sets the number of hash functions; by
        default, each filter uses enough to produce fewer false positives than the number of keys it contains.
        """
        included_df = stage(members_df.select("key").distinct(), "listed-keys")
        excluded_df = universe_df.select("key")
        num_excluded = universe_size
        levels = []
        while num_included := included_df.count():
            default_hashes = max(
                _MIN_HASHES, ceil(log2(sqrt(2) * max(num_excluded, 1) / num_included))
            )
            levels.append(
                BloomFilter.of(
                    included_df,
                    num_included,
                    hashes or default_hashes,
                    seed=len(levels),
                )
            )
            matched_df = excluded_df.where(levels[-1].might_hold(F.col("key")))
            included_df, excluded_df, num_excluded = (
                stage(_subtract_keys(matched_df, included_df), "false-positives"),
                included_df,
                num_included,
            )
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Return whether ``key`` is a member. Exact for members and keys in the universe; others may be misclassified."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = F.when(level.might_hold(key), is_member).otherwise(
                depth % 2 == 1
            )
        return is_member


def _subtract_keys(keys_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``excluded_df``. Partial aggregation collapses hot keys before the shuffle."""
    flagged_df = keys_df.withColumn("unwanted", F.lit(False)).union(
        excluded_df.withColumn("unwanted", F.lit(True))
    )
    return (
        flagged_df.groupBy("key")
        .agg(F.bool_or("unwanted").alias("unwanted"))
        .where("NOT unwanted")
        .select("key")
    )
