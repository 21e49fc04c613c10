"""Collocation mining: find phrases whose words occur together more often than separately.

Candidates from ``phrase_candidates`` are compiled into size-bounded double-array tries and broadcast. Each task starts
a trie traversal at every word of a chunk, advances all traversals one word per vectorized step, and counts accepting
states with ``bincount``. The counts are then summed across tasks. Tries match actual words, so counts are exact.

If the candidates do not fit in one trie, they are sharded by first word. The text is sharded once by the same key, as
a short window of words starting at each position. Each trie then scans only its own shard instead of the whole corpus.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.batches import (
    PACKED_SCHEMA,
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
    ranges,
    reduce_ranges,
)
from tallymill.llm.double_array import DEAD, NONE, ROOT, DoubleArrayTrie, build_trie
from tallymill.llm.frames import prepare_lookup_table, coalesce_empty
from tallymill.llm.phrase_candidates import (
    TEXT_CHUNK_BYTES,
    TokenizedChunk,
    FrequentBucketFilter,
    find_candidate_phrases,
    find_longest_candidates,
)
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

UNKNOWN_LANGUAGE = "und"
# A candidate's weight toward trie capacity: one phrase per 64 bytes, rounded up.
_PHRASE_LOAD_SQL = "ceil((octet_length(lang) + octet_length(phrase)) / 64)"
_COUNTS_PER_PACK = 2**12
_RANKING_SLICES = 256


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and size limits for collocation mining.

    A collocation has 2 to ``max_words`` words and occurs at least ``min_count`` times in its language. It is dropped as
    a fragment if a longer such phrase contains it and has at least ``fragment_percent`` percent of its count. The other
    fields limit the size of each broadcast and do not affect results.
    """

    min_count: int = 30
    max_words: int = 4
    fragment_percent: int = 80
    trie_phrases: int = 1_000_000
    sieve_bytes: int = 2**24

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.trie_phrases) < 1
            or self.max_words < 2
            or self.sieve_bytes < 8
        ):
            raise ValueError(
                "needs min_count >= 1, max_words >= 2, trie_phrases >= 1 and sieve_bytes >= 8"
            )


def find_collocations(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find all collocations in ``docs`` (``lang``, ``text``).

    Returns the columns of ``score_phrases`` plus ``n_words``, the total word count of the language.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span a line break or any of
    ``.,;:!?``. Overlapping occurrences are all counted.

    A null language becomes ``und``, and null or empty text has no words. Rows are not deduplicated, and ids and other
    columns are ignored. Long texts and words are not truncated. Empty input returns no rows.
    """
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(
        alias_columns(lang=lang, text=F.make_valid_utf8(coalesce_empty("text")))
    )
    word_counts = map_chunks(
        texts, _count_words, "lang string, n_words long", TEXT_CHUNK_BYTES
    )
    lang_totals = materialize(
        word_counts.groupBy("lang").agg(*alias_columns(n_words="sum(n_words)"))
    )
    phrase_counts = _find_frequent_phrases(
        texts, lang_totals.agg(F.sum("n_words")).first()[0] or 0, config
    )
    return score_phrases(phrase_counts, config.fragment_percent).join(
        broadcast_if_small(lang_totals), "lang"
    )


def score_phrases(counts: DataFrame, fragment_percent: int) -> DataFrame:
    """Score multi-word phrases in ``counts`` (``lang``, ``phrase``, ``count``), which must include their subphrases.

    ``score`` is the minimum Dice coefficient over all split points between words, in millionths and rounded down. Ties
    go to the first split point. ``left_count`` and ``right_count`` are the counts of the two sides of that split.
    Products are computed as decimals to avoid overflow.
    """
    phrases = counts.withColumn("words", F.split("phrase", " ")).filter(
        "size(words) > 1"
    )
    splits = phrases.withColumn(
        "cut", F.explode(F.expr("sequence(1, size(words) - 1)"))
    )
    for side, slice_sql in ("left", "slice(words, 1, cut)"), (
        "right",
        "slice(words, cut + 1, size(words))",
    ):
        side_counts = counts.select(
            "lang", *alias_columns(part="phrase", **{f"{side}_count": "count"})
        )
        splits = splits.withColumn("part", F.array_join(F.expr(slice_sql), " ")).join(
            side_counts.hint("merge"), ["lang", "part"]
        )
    dice_sql = f"2000000 * {_cast_to_decimal('count')} DIV ({_cast_to_decimal('left_count')} + right_count)"
    min_score_split = F.min(
        F.struct(*alias_columns(score=dice_sql), "cut", "left_count", "right_count")
    )
    scored = splits.groupBy("lang", "phrase", "count").agg(
        min_score_split.alias("weakest")
    )

    max_enclosing_counts = (
        phrases.withColumn("length", F.explode(F.expr("sequence(2, size(words))")))
        .filter("length < size(words)")
        .withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
        .groupBy(
            "lang",
            *alias_columns(phrase="array_join(slice(words, start, length), ' ')"),
        )
        .agg(*alias_columns(around="max(count)"))
    )
    return (
        scored.join(max_enclosing_counts, ["lang", "phrase"], "left")
        .filter(
            f"around IS NULL OR 100 * {_cast_to_decimal('around')} < {fragment_percent:d} * {_cast_to_decimal('count')}"
        )
        .select(
            "lang",
            "phrase",
            "count",
            "weakest.left_count",
            "weakest.right_count",
            "weakest.score",
        )
    )


def strongest(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` collocations per language, with a 1-based ``rank`` by score, then count, then phrase bytes.

    Ranks within hash buckets first to avoid skew, so no single task sorts every phrase of the most common language.
    """
    sort_order = F.desc("score"), F.desc("count"), "phrase"
    for partition_keys in ["lang", F.pmod(F.xxhash64("phrase"), _RANKING_SLICES)], [
        "lang"
    ]:
        ranked = scored.withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*partition_keys).orderBy(*sort_order)
            ),
        )
        scored = ranked.filter(F.col("rank") <= top_k)
    return scored


def _cast_to_decimal(count: str) -> str:
    return f"CAST({count} AS decimal(20, 0))"


def _count_words(chunk: pa.RecordBatch) -> Columns:
    return {"lang": chunk["lang"], "n_words": np.diff(TokenizedChunk(chunk).offsets)}


def _find_frequent_phrases(
    texts: DataFrame, n_words: int, config: MiningConfig
) -> DataFrame:
    """Materialize every ``lang`` and ``phrase``, including single words, whose ``count`` is at least ``min_count``."""
    bucket_filter = FrequentBucketFilter.empty(n_words, config.sieve_bytes)
    candidates, bucket_filter = find_candidate_phrases(
        texts, bucket_filter, config.min_count, config.max_words
    )
    candidates = materialize(candidates)
    n_shards = math.ceil(
        (candidates.agg(F.sum(F.expr(_PHRASE_LOAD_SQL))).first()[0] or 0)
        / config.trie_phrases
    )
    if not n_shards:
        return candidates.select("lang", "phrase", *alias_columns(count="bigint(NULL)"))

    shard = F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 1)), n_shards)
    trie_keys = _assign_trie_keys(
        candidates.withColumn("shard", shard), config.trie_phrases
    )
    tries = materialize(
        trie_keys.groupBy("shard", "part").applyInArrow(
            _compile_trie, "shard long, part long, packed binary"
        )
    )
    sharded_texts = (
        _write_shards(
            find_longest_candidates(texts, bucket_filter, config.max_words), shard
        )
        if n_shards > 1
        else None
    )
    count_dfs = []
    for shard_id, part in tries.select("shard", "part").collect():
        in_shard = F.col("shard") == shard_id
        (serialized_trie,) = (
            tries.filter(in_shard & (F.col("part") == part))
            .select("packed")
            .collect()[0]
        )
        counts = _aggregate_trie_counts(
            texts if sharded_texts is None else sharded_texts.filter(in_shard),
            serialized_trie,
            from_every_word=sharded_texts is None,
        )
        count_dfs.append(
            counts.withColumns({"shard": F.lit(shard_id), "part": F.lit(part)})
        )
    frequent = reduce(DataFrame.union, count_dfs).filter(
        F.col("count") >= config.min_count
    )
    return materialize(
        trie_keys.join(frequent.hint("merge"), ["shard", "part", "key_no"]).select(
            "lang", "phrase", "count"
        )
    )


def _write_shards(phrases: DataFrame, shard: Column) -> DataFrame:
    return materialize(
        phrases.select("lang", *alias_columns(text="phrase", shard=shard)),
        partition_by="shard",
    )


def _assign_trie_keys(candidates: DataFrame, max_trie_phrases: int) -> DataFrame:
    """Assign each candidate a trie and a key index in it. Shards skewed by a common word are split into parts."""
    part_counts = candidates.groupBy("shard").agg(
        *alias_columns(n_parts=f"ceil(sum({_PHRASE_LOAD_SQL}) / {max_trie_phrases})")
    )
    assigned = candidates.join(prepare_lookup_table(part_counts), "shard").selectExpr(
        "*", "pmod(hash(lang, phrase), n_parts) AS part"
    )
    trie_window = Window.partitionBy("shard", "part").orderBy("lang", "phrase")
    return materialize(
        assigned.withColumn("key_no", F.row_number().over(trie_window) - 1)
    )


def _compile_trie(candidates: pa.Table) -> pa.Table:
    """Build and serialize one trie. Each key is the dictionary-encoded language followed by the encoded words."""
    candidates = candidates.sort_by("key_no")
    phrases = pc.split_pattern(
        candidates["phrase"].combine_chunks().cast(pa.string()), " "
    )
    langs = candidates["lang"].combine_chunks().cast(pa.string()).dictionary_encode()
    words = phrases.flatten().dictionary_encode()
    lengths = phrases.value_lengths().to_numpy()
    keys = np.full((len(phrases), 1 + lengths.max()), NONE, np.int32)
    keys[:, 0] = langs.indices.to_numpy()
    keys[phrases.value_parent_indices().to_numpy(), ranges(1, lengths)] = (
        words.indices.to_numpy()
    )
    payload = langs.dictionary, words.dictionary, len(keys), *build_trie(keys)
    return candidates.select(["shard", "part"])[:1].append_column(
        "packed", pa.array([pickle.dumps(payload)])
    )


def _aggregate_trie_counts(
    texts: DataFrame, serialized_trie: bytes, from_every_word: bool
) -> DataFrame:
    """Broadcast one trie and materialize the ``count`` for each ``key_no``, then destroy the broadcast."""
    broadcast_trie = texts.sparkSession.sparkContext.broadcast(serialized_trie)
    try:
        partial_counts = map_partitions(
            texts.select("lang", "text"),
            partial(_count_phrases, broadcast_trie, from_every_word),
            PACKED_SCHEMA,
        )
        return materialize(
            reduce_ranges(partial_counts, _merge_counts, "key_no long, count long")
        )
    finally:
        broadcast_trie.destroy()


def _encode_symbols(values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    return pc.index_in(values, dictionary).fill_null(NONE).to_numpy()


def _count_phrases(
    shared: Broadcast, from_every_word: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    langs, words, n_keys, *trie_arrays = pickle.loads(shared.value)
    trie = DoubleArrayTrie(*trie_arrays)
    counts = np.zeros(n_keys + -n_keys % _COUNTS_PER_PACK, np.int64)
    for chunk in map(TokenizedChunk, iter_chunks(batches, TEXT_CHUNK_BYTES)):
        symbols = _encode_symbols(chunk.words.dictionary, words)[chunk.words.indices]
        lengths = np.diff(chunk.offsets)
        n_starts = lengths if from_every_word else lengths.clip(max=1)
        positions = ranges(chunk.offsets[:-1], n_starts)
        states = np.repeat(
            trie.advance(
                np.full(len(lengths), ROOT), _encode_symbols(chunk.langs, langs)
            ),
            n_starts,
        )
        while len(positions):
            states = trie.advance(states, symbols[positions])
            matched_keys = trie.accepts.take(states)
            counts += np.bincount(
                matched_keys[matched_keys != NONE], minlength=len(counts)
            )
            active = np.flatnonzero((states != DEAD) & chunk.goes_on[positions])
            positions = positions[active] + 1
            states = states[active]
    packs = counts.reshape(-1, _COUNTS_PER_PACK)
    nonzero_ranges = np.flatnonzero(packs.any(axis=1))
    yield {
        "range": nonzero_ranges,
        "packed": [
            pack.astype(np.min_scalar_type(pack.max())).tobytes()
            for pack in packs[nonzero_ranges]
        ],
    }


def _merge_counts(number: int, batches: Iterator[list[bytes]]) -> Columns:
    totals = np.zeros(_COUNTS_PER_PACK, np.uint64)
    for pack in chain.from_iterable(batches):
        totals += np.frombuffer(pack, f"u{len(pack) // _COUNTS_PER_PACK}")
    return {
        "key_no": number * _COUNTS_PER_PACK + np.flatnonzero(totals),
        "count": totals[totals > 0],
    }
