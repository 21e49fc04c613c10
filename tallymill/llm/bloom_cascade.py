"""Exact set membership from a cascade of Bloom filters, in built-in expressions only.

The first level holds the listed keys. The second holds the first one's false positives among all keys that can ever
be asked about, the third the listed keys that pass the second, and so on until a level makes no mistake (Larisch et
al., "CRLite", 2017). Within that universe the answer is exact, and its size follows the list, not the universe.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.runtime.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class BloomFilter:
    """The bits of one level as 64-bit words. ``seed`` makes its hash functions independent of the other levels'."""

    seed: int
    n_hashes: int
    words: tuple[int, ...]

    def may_contain(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<long>")
        return F.forall(
            _bit_positions(key, self.seed, self.n_hashes, len(self.words)),
            lambda bit: F.getbit(
                F.get(words, F.shiftright(bit, 6).cast("int")), bit % 64
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """Levels that hold listed and unlisted keys by turns."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed. It is not of the kind of the first level that rejects it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.may_contain(key), answer).otherwise(depth % 2 == 1)
        return answer


@scratch_scope()
def build_cascade(
    listed: DataFrame, universe: DataFrame, min_hashes: int = 6
) -> BloomCascade:
    """The cascade for the ``key`` columns of a list and of a universe. Keys may repeat; null keys are ignored.

    A level lets about one in ``2 ** min_hashes`` wrong keys pass. The first is stricter where the universe is large,
    so that its false positives are fewer than the listed keys. The bits are collected and become part of the plan:
    about 10 bytes per listed key at most, for a universe of up to 10 ** 12 keys.
    """
    listed, universe = (
        keys.select("key").filter("key IS NOT NULL") for keys in (listed, universe)
    )
    listed = materialize(listed.distinct())
    if not (n_listed := listed.count()):
        return BloomCascade(())
    n_hashes = max(
        min_hashes, math.ceil(math.log2(1 + 2 * universe.count() / n_listed))
    )
    levels = [_build_filter(listed, n_listed, 0, n_hashes)]

    key = F.col("key")
    passing = universe.filter(levels[0].may_contain(key)).withColumn(
        "is_listed", F.lit(False)
    )
    both = passing.unionByName(listed.withColumn("is_listed", F.lit(True)))
    undecided = materialize(
        both.groupBy("key").agg(F.bool_or("is_listed").alias("is_listed"))
    )
    while True:
        mistaken = undecided.filter(F.col("is_listed") == (len(levels) % 2 == 0))
        if not (n_mistaken := mistaken.count()):
            return BloomCascade(tuple(levels))
        levels.append(_build_filter(mistaken, n_mistaken, len(levels), min_hashes))
        undecided = materialize(undecided.filter(levels[-1].may_contain(key)))


def _bit_positions(key: Column, seed: int, n_hashes: int, n_words: int) -> Column:
    functions = F.sequence(F.lit(1), F.lit(n_hashes))
    return F.transform(
        functions,
        lambda function: F.pmod(F.xxhash64(F.lit(seed), function, key), 64 * n_words),
    )


def _build_filter(
    keys: DataFrame, n_keys: int, seed: int, n_hashes: int
) -> BloomFilter:
    """A filter that is half full, at which each hash function halves the false positives."""
    words = [0] * math.ceil(n_keys * n_hashes / math.log(2) / 64)
    bits = keys.select(
        F.explode(_bit_positions(F.col("key"), seed, n_hashes, len(words))).alias("bit")
    )
    for number, word in (
        bits.groupBy(F.expr("bit >> 6"))
        .agg(*alias_columns(word="bit_or(1L << int(bit & 63))"))
        .collect()
    ):
        words[number] = word
    return BloomFilter(seed, n_hashes, tuple(words))
