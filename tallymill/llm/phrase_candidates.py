"""Candidate generation for frequent phrase mining, with no false negatives.

Two pruning rules are safe. A phrase is no more frequent than its subphrases (Apriori), and no more frequent than its
hash bucket (Park, Chen and Yu, 1995). Buckets are therefore counted in one pass per phrase length, including only the
phrases whose two (n-1)-word subphrases are in frequent buckets. Each pass shuffles four bytes per bucket per text
chunk. Only phrases in frequent buckets are ever converted to strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.functions.columns import alias_columns
from tallymill.llm.batches import (
    PACKED_SCHEMA,
    Columns,
    iter_chunks,
    to_list_array,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
    ranges,
    reduce_ranges,
)
from tallymill.llm.words import mix64
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

TEXT_CHUNK_BYTES = 2**21

# Spaces and breaks both delimit words. Breaks also end a clause, and phrases never span clauses.
_SPACES, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
_LETTER, _SPACE, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if byte in _BREAKS else _SPACE if byte in _SPACES else _LETTER
    for byte in range(256)
)

_BUCKETS_PER_WORD = 4
# A packed count is 32 bits: the bucket's offset within its range, and a counter that means "frequent" once saturated.
_RANGE_BITS, _COUNT_BITS = 22, 10
_SATURATED_COUNT = 2**_COUNT_BITS - 1
_DEDUP_CACHE_BITS = 21
_CANDIDATES_SCHEMA = pa.schema({"lang": pa.string(), "lines": pa.string()})


class PhraseOccurrences(NamedTuple):
    """Occurrences of equal-length phrases: ascending start word positions, and hashes that include the language."""

    places: np.ndarray
    hashes: np.ndarray

    def only(self, selector: np.ndarray) -> PhraseOccurrences:
        return PhraseOccurrences(self.places[selector], self.hashes[selector])

    def buckets(self, bucket_bits: int) -> np.ndarray:
        return (self.hashes >> (64 - bucket_bits)).view(np.int64)


class TokenizedChunk:
    """The ASCII-lowercased words of a chunk of ``lang`` and ``text`` rows, flattened into one sequence."""

    def __init__(self, chunk: pa.RecordBatch):
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(chunk["text"]).cast(pa.string()), "", "\n"
        )
        self._bytes, text_starts = _string_buffers(terminated)
        self._kinds = np.frombuffer(
            self._bytes.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._kinds == _LETTER, prepend=False))
        self._starts = boundaries[::2].copy()
        self._ends = boundaries[1::2]
        self.langs = chunk["lang"].cast(pa.string())
        self.offsets = np.searchsorted(self._starts, text_starts)

    @cached_property
    def words(self) -> pa.DictionaryArray:
        word_offsets = lengths_to_offsets(self._ends - self._starts).astype(np.int32)
        buffers = map(
            pa.py_buffer,
            (word_offsets, self._bytes.tobytes().translate(None, _SPACES + _BREAKS)),
        )
        return pa.StringArray.from_buffers(
            len(self._starts), *buffers
        ).dictionary_encode()

    @cached_property
    def goes_on(self) -> np.ndarray:
        """Boolean mask of the words that are followed by another word in the same clause."""
        starts_clause = np.zeros(len(self._starts) + 1, bool)
        starts_clause[
            np.searchsorted(self._starts, np.flatnonzero(self._kinds == _BREAK))
        ] = True
        return ~starts_clause[1:]

    def single_words(self) -> PhraseOccurrences:
        lang_hashes = np.repeat(mix64(_hash_strings(self.langs)), np.diff(self.offsets))
        return PhraseOccurrences(
            np.arange(len(lang_hashes)),
            lang_hashes
            + _hash_strings(self.words.dictionary)[self.words.indices.to_numpy()],
        )

    def extended(self, ngrams: PhraseOccurrences) -> PhraseOccurrences:
        """Return the (n+1)-grams whose n-word prefix and suffix are both in ``ngrams``."""
        prefixes = np.flatnonzero(
            (np.diff(ngrams.places) == 1) & self.goes_on[ngrams.places[:-1]]
        )
        return PhraseOccurrences(
            ngrams.places[prefixes],
            mix64(3 * ngrams.hashes[prefixes] + ngrams.hashes[prefixes + 1]),
        )

    def whole_texts(self) -> PhraseOccurrences:
        """Hash each text as a single phrase. Every text must contain at least one word and no break characters."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        hashes = np.zeros(len(starts), np.uint64)
        phrases = self.single_words()
        for length in range(1, lengths.max() + 1):
            hashes[lengths == length] = phrases.hashes[
                np.searchsorted(phrases.places, starts[lengths == length])
            ]
            phrases = self.extended(phrases)
        return PhraseOccurrences(starts, hashes)

    def spelled(self, positions: np.ndarray, lengths: np.ndarray) -> Columns:
        words = self.words.take(ranges(positions, lengths)).dictionary_decode()
        return {
            "lang": self.langs.take(
                np.searchsorted(self.offsets, positions, side="right") - 1
            ),
            "phrase": pc.binary_join(
                to_list_array(lengths_to_offsets(lengths), words), " "
            ),
        }


def _string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their offsets."""
    joined = pc.binary_join(to_list_array([0, len(strings)], strings), "")[
        0
    ].as_buffer()
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def _hash_strings(strings: pa.StringArray) -> np.ndarray:
    data, offsets = _string_buffers(strings)
    byte_hashes = mix64((ranges(1, np.diff(offsets)) << 8 | data).view(np.uint64))
    return mix64(
        np.diff(lengths_to_offsets(byte_hashes.view(np.int64))[offsets]).view(np.uint64)
    )


@dataclass(frozen=True)
class FrequentBucketFilter:
    """A size-bounded bitmap of the frequent buckets. Collisions can only cause false positives."""

    bucket_bits: int
    bitmap: np.ndarray

    @classmethod
    def empty(cls, n_words: int, max_bytes: int) -> FrequentBucketFilter:
        bucket_bits = max((_BUCKETS_PER_WORD * n_words).bit_length(), _RANGE_BITS)
        return cls(
            bucket_bits,
            np.zeros(2 ** min(bucket_bits - 6, max_bytes.bit_length() - 4), np.int64),
        )

    def buckets(self, phrases: PhraseOccurrences) -> np.ndarray:
        return phrases.buckets(self.bucket_bits)

    def passing(self, phrases: PhraseOccurrences) -> PhraseOccurrences:
        buckets = self.buckets(phrases)
        slot_bits = self.bitmap.take((buckets >> 6) & (len(self.bitmap) - 1))
        return phrases.only(np.flatnonzero((slot_bits >> (buckets & 63)) & 1 == 1))

    def widened(self, frequent_buckets: DataFrame) -> FrequentBucketFilter:
        """Return a copy of this filter that also accepts every ``bucket`` in ``frequent_buckets``."""
        slots = frequent_buckets.groupBy(
            *alias_columns(slot=f"shiftright(bucket, 6) & {len(self.bitmap) - 1}")
        )
        updates = slots.agg(
            *alias_columns(bits="bit_or(1L << int(bucket & 63))")
        ).toArrow()
        bitmap = self.bitmap.copy()
        bitmap[updates["slot"].to_numpy()] |= updates["bits"].to_numpy()
        return replace(self, bitmap=bitmap)

    def survivors(
        self, tokenized: TokenizedChunk, max_words: int
    ) -> Iterator[tuple[int, PhraseOccurrences]]:
        """Yield each length with the phrases that pass the filter and whose subphrases all pass too."""
        phrases = tokenized.single_words()
        for length in range(1, max_words + 1):
            phrases = self.passing(phrases)
            yield length, phrases
            phrases = tokenized.extended(phrases)


def find_candidate_phrases(
    texts: DataFrame, sieve: FrequentBucketFilter, min_count: int, max_words: int
) -> tuple[DataFrame, FrequentBucketFilter]:
    """Find the phrases of up to ``max_words`` words that may occur at least ``min_count`` times.

    Returns the candidates (``lang``, ``phrase``) and the populated bucket filter.
    """
    buckets_by_length = []
    for length in range(1, max_words + 1):
        bucket_counts = map_chunks(
            texts,
            partial(_count_buckets, sieve, length),
            PACKED_SCHEMA,
            TEXT_CHUNK_BYTES,
        )
        buckets_by_length.append(
            materialize(
                reduce_ranges(
                    bucket_counts,
                    partial(_find_frequent_buckets, min_count),
                    "bucket long",
                )
            )
        )
        sieve = sieve.widened(buckets_by_length[-1])
    packed_candidates = map_partitions(
        texts, partial(_emit_candidates, sieve, max_words), PACKED_SCHEMA
    )
    deduplicate = partial(_deduplicate_candidates, sieve.bucket_bits)
    candidates = reduce_ranges(
        packed_candidates, deduplicate, "lang string, phrase string, bucket long"
    )
    frequent_buckets = broadcast_if_small(reduce(DataFrame.union, buckets_by_length))
    return (
        candidates.join(frequent_buckets, "bucket", "left_semi").drop("bucket"),
        sieve,
    )


def find_longest_candidates(
    texts: DataFrame, sieve: FrequentBucketFilter, max_words: int
) -> DataFrame:
    """For each word that passes the filter, return its ``lang`` and the longest passing ``phrase`` starting there."""

    def extract_longest(chunk: pa.RecordBatch) -> Columns:
        tokenized = TokenizedChunk(chunk)
        lengths = np.zeros(tokenized.offsets[-1], np.int64)
        for length, phrases in sieve.survivors(tokenized, max_words):
            lengths[phrases.places] = length
        return tokenized.spelled(np.flatnonzero(lengths), lengths[lengths > 0])

    return map_chunks(texts, extract_longest, "lang string, phrase string")


def _count_buckets(
    sieve: FrequentBucketFilter, length: int, chunk: pa.RecordBatch
) -> Columns:
    tokenized = TokenizedChunk(chunk)
    phrases = tokenized.single_words()
    for _ in range(length - 1):
        phrases = tokenized.extended(sieve.passing(phrases))
    buckets, counts = np.unique(sieve.buckets(phrases), return_counts=True)
    packed_counts = (buckets << _COUNT_BITS | counts.clip(max=_SATURATED_COUNT)).astype(
        np.uint32
    )
    range_ids, starts = np.unique(buckets >> _RANGE_BITS, return_index=True)
    return {
        "range": range_ids,
        "packed": [part.tobytes() for part in np.split(packed_counts, starts)[1:]],
    }


def _find_frequent_buckets(
    min_count: int, number: int, batches: Iterator[list[bytes]]
) -> Columns:
    totals = np.zeros(2**_RANGE_BITS, np.int64)
    for payloads in batches:
        packed_counts = np.frombuffer(b"".join(payloads), np.uint32).astype(np.int64)
        counts = packed_counts & _SATURATED_COUNT
        np.add.at(
            totals,
            packed_counts >> _COUNT_BITS,
            np.where(counts == _SATURATED_COUNT, min_count, counts),
        )
    return {"bucket": number << _RANGE_BITS | np.flatnonzero(totals >= min_count)}


def _emit_candidates(
    sieve: FrequentBucketFilter, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit the phrases that pass the filter, with best-effort deduplication by 64-bit hash within each task.

    Most tasks still emit most candidates, so only the phrase text is shuffled, as newline-delimited ``lines`` per
    language.
    """
    seen_hashes = np.zeros(2**_DEDUP_CACHE_BITS, np.uint64)
    for tokenized in map(TokenizedChunk, iter_chunks(batches, TEXT_CHUNK_BYTES)):
        matches = []
        for length, phrases in sieve.survivors(tokenized, max_words):
            slots = (phrases.hashes >> (64 - _DEDUP_CACHE_BITS)).view(np.int64)
            unseen = phrases.only(seen_hashes[slots] != phrases.hashes)
            seen_hashes[slots] = phrases.hashes
            distinct = unseen.only(np.unique(unseen.hashes, return_index=True)[1])
            matches.append(
                np.stack(
                    [
                        sieve.buckets(distinct),
                        distinct.places,
                        np.full(len(distinct.places), length),
                    ]
                )
            )
        buckets, positions, lengths = np.hstack(matches)
        phrase_table = pa.table(
            tokenized.spelled(positions, lengths) | {"range": buckets >> _RANGE_BITS}
        )
        grouped = (
            phrase_table.group_by(["range", "lang"], use_threads=False)
            .aggregate([("phrase", "list")])
            .sort_by("range")
        )
        langs, phrases = (
            grouped[name].combine_chunks() for name in ("lang", "phrase_list")
        )
        candidates = pa.record_batch(
            [langs, pc.binary_join(phrases, "\n")], _CANDIDATES_SCHEMA
        )
        range_ids, *extents = np.unique(
            grouped["range"].to_numpy(), return_index=True, return_counts=True
        )
        yield {
            "range": range_ids,
            "packed": [
                batch.serialize().to_pybytes()
                for batch in map(candidates.slice, *extents)
            ],
        }


def _deduplicate_candidates(
    bucket_bits: int, number: int, batches: Iterator[list[bytes]]
) -> Columns:
    """Return the distinct (``lang``, ``phrase``) pairs of one bucket range, each with its hash ``bucket``."""
    distinct = pa.schema({"lang": pa.string(), "text": pa.string()}).empty_table()
    for payloads in batches:
        decoded = pa.concat_batches(
            [
                pa.ipc.read_record_batch(pa.py_buffer(payload), _CANDIDATES_SCHEMA)
                for payload in payloads
            ]
        )
        lines = pc.split_pattern(decoded["lines"], "\n")
        phrases = pa.table(
            {
                "lang": decoded["lang"].take(lines.value_parent_indices()),
                "text": lines.flatten(),
            }
        )
        distinct = (
            pa.concat_tables([distinct, phrases])
            .group_by(["lang", "text"], use_threads=False)
            .aggregate([])
        )
    candidates = pa.concat_batches(distinct.to_batches())
    return {
        "lang": candidates["lang"],
        "phrase": candidates["text"],
        "bucket": TokenizedChunk(candidates).whole_texts().buckets(bucket_bits),
    }
