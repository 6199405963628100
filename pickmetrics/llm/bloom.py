"""Exact set membership using a Bloom filter cascade, built and evaluated with SQL functions.

The first level stores the member keys. Each subsequent level stores the false positives of the
previous one: non-members at the second level, members at the third, and so on until none remain.
A key is a member if it matches an odd number of levels before its first miss (Larisch et al.,
"CRLite", 2017). The result is exact for every key in the universe the cascade was built over, and
takes a few bytes per *member* key, regardless of the size of that universe.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    xxhash64,
)

from pickmetrics.workspace import materialize

MAX_BYTES = 32 << 20


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: a bit array stored as 64-bit words, plus its hash count and seed."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def accepts(self, key: Column) -> Column:
        """Return true for every inserted key, and for occasional false positives."""
        # A single string is sent to the JVM much faster than a list, and is constant-folded there.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        return forall(
            _bit_positions(key, len(self.words), self.hashes, self.seed),
            lambda bit: getbit(get(words, _word_index(bit)), _place_of(bit)) == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternate between member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member. Null keys return false."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade that separates the keys in ``members_df`` from the rest of ``universe_df``.

    Both inputs have a single string column; duplicates are allowed and nulls are ignored. The
    universe is scanned twice, and only its false positives are shuffled. Raises ``ValueError`` if
    the cascade would exceed ``max_bytes``; in that case, split the keys across several cascades.
    """
    universe_df = universe_df.toDF("key").dropna()
    include_df = materialize(members_df.toDF("key").dropna().distinct(), "listed-keys")
    num_keys = include_df.count()
    if not num_keys:
        return BloomCascade(())

    # At this rate the first level has about as many false positives as members.
    fp_rate = num_keys / (universe_df.agg(approx_count_distinct("key")).first()[0] + 1)
    levels = [_build_filter(include_df, num_keys, min(fp_rate, 0.1), 0, max_bytes)]
    matched_df = universe_df.filter(levels[0].accepts(col("key")))
    exclude_df = include_df
    include_df = materialize(_subtract_keys(matched_df, include_df), "false-positives")

    while num_keys := include_df.count():
        remaining_bytes = max_bytes - 8 * sum(len(level.words) for level in levels)
        levels.append(
            _build_filter(include_df, num_keys, 0.1, len(levels), remaining_bytes)
        )
        false_positives_df = exclude_df.filter(levels[-1].accepts(col("key")))
        exclude_df = include_df
        include_df = materialize(false_positives_df, "false-positives")
    return BloomCascade(tuple(levels))


def _build_filter(
    keys_df: DataFrame, num_keys: int, fp_rate: float, seed: int, max_bytes: int
) -> BloomFilter:
    num_hashes = math.ceil(-math.log2(fp_rate))
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
    if 8 * num_words > max_bytes:
        raise ValueError(
            f"a level of {num_keys} keys needs {8 * num_words} bytes, and {max_bytes} are left"
        )
    bits_df = keys_df.select(
        explode(_bit_positions(col("key"), num_words, num_hashes, seed)).alias("bit")
    )
    mask = call_function("shiftleft", lit(1).cast("long"), _place_of(col("bit")))
    words_by_index = dict(
        bits_df.groupBy(_word_index(col("bit"))).agg(bit_or(mask)).collect()
    )
    return BloomFilter(
        tuple(words_by_index.get(i, 0) for i in range(num_words)), num_hashes, seed
    )


def _bit_positions(key: Column, num_words: int, num_hashes: int, seed: int) -> Column:
    salts = sequence(lit(seed << 8), lit((seed << 8) + num_hashes - 1))
    return transform(salts, lambda salt: pmod(xxhash64(salt, key), lit(64 * num_words)))


def _word_index(bit: Column) -> Column:
    return shiftright(bit, 6).cast("int")


def _place_of(bit: Column) -> Column:
    return bit.bitwiseAND(63).cast("int")


def _subtract_keys(keys_df: DataFrame, other_df: DataFrame) -> DataFrame:
    tagged_df = keys_df.withColumn("other", lit(False)).union(
        other_df.withColumn("other", lit(True))
    )
    return (
        tagged_df.groupBy("key")
        .agg(F.max("other").alias("other"))
        .filter("NOT other")
        .select("key")
    )
