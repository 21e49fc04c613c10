"""Near-duplicate grouping with MinHash LSH, verifying every edge against the full shingle sets.

Documents with identical shingle sets are deduplicated to one representative. Representatives whose signatures match
on an entire band share a bucket. A bucket's candidate pairs are never materialized. Instead, its members are split
into *tiles* of bounded size, and a task compares the members of a tile, first by signature and then by shingle set,
emitting only a spanning forest.

This runs in two passes. The first compares each document with the leaders of its buckets, which connects a group of
any size at linear cost. The second handles buckets that still span several components, comparing each member outside
the largest component with all other members. No match within a bucket is missed, regardless of bucket size.

Pages generated from the same template produce oversized buckets without being duplicates. Before such a bucket is
tiled, the shingles unique to each set are counted, giving a similarity upper bound that rules out matches between
most of the sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.batches import (
    Columns,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
    ranges,
)
from tallymill.llm.components import connected_components
from tallymill.llm.frames import prepare_lookup_table, select_texts
from tallymill.llm.words import mix64, split_on_whitespace, window_hashes
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

_INITIAL_LEADER_COUNT = 2
_SCREEN_DEVIATIONS = 5
_MULTIPLE_OWNERS = -1


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for shingling, LSH banding and similarity comparison.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults that is 5e-6 at 0.8 and 6e-9 at 0.85. The tile sizes bound per-task memory and do not affect results.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    tile_documents: int = 256
    tile_characters: int = 2_000_000
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be from 1 to 100")
        if (
            min(
                self.shingle_words,
                self.bands,
                self.band_rows,
                self.tile_documents,
                self.tile_characters,
            )
            < 1
        ):
            raise ValueError("shingles, bands and tiles must have a size of at least 1")

    @property
    def length(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum matching signature positions for a candidate pair. Fewer is too far below the threshold to be noise."""
        threshold = self.threshold_percent / 100
        return self.length * threshold - _SCREEN_DEVIATIONS * math.sqrt(
            self.length * threshold * (1 - threshold)
        )


def group_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each row.

    Two documents match if the Jaccard similarity of their word shingle sets is at least the threshold, and groups are
    the connected components of the match graph. Words are split on ASCII whitespace, A to Z are lowercased, and
    shingles are compared by 64-bit hash. A text shorter than the shingle width produces a single shingle.

    Null, empty or blank text has no shingles and matches nothing. Rows that share an id are treated as one document,
    which can match through any of its texts. A row with a null id matches nothing, has no component and is kept.
    Long texts are not truncated, and empty input returns no rows.
    """
    texts = select_texts(docs)
    schema = (
        "doc_id long, n_chars long, n_shingles long, set_id binary, signature binary"
    )
    signatures = materialize(
        map_chunks(texts, partial(_compute_chunk_signatures, minhash), schema)
    )
    # Give each shingle set a surrogate key, since one doc_id may have several texts.
    sets = materialize(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_id", "signature", "n_shingles")
        .agg(
            *alias_columns(
                doc_id="min(doc_id)",
                n_chars="min_by(n_chars, doc_id)",
                n_rows="count(*)",
            )
        )
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    representatives = prepare_lookup_table(
        sets.filter("n_rows > 1").select("set_id", F.col("doc_id").alias("right"))
    )
    duplicate_edges = signatures.join(representatives, "set_id").select(
        F.col("doc_id").alias("left"), "right"
    )

    members = _assign_buckets(sets, minhash)
    candidate_sets = sets.join(
        broadcast_if_small(members.select("set_no")), "set_no", "left_semi"
    )
    candidate_sets = prepare_lookup_table(
        candidate_sets.select("set_no", "doc_id", "signature")
    )
    leader_edges = _find_edges(
        _build_leader_tiles(members, minhash), candidate_sets, texts, minhash
    )
    components = connected_components(duplicate_edges.unionByName(leader_edges))
    unresolved_members = _prune_candidates(
        _find_unresolved_members(_with_component(members, components)),
        sets,
        texts,
        minhash,
    )
    remaining_edges = _find_edges(
        _build_remaining_tiles(unresolved_members, minhash),
        candidate_sets,
        texts,
        minhash,
    )
    components = connected_components(
        components.toDF("left", "right").unionByName(remaining_edges)
    )

    return _with_component(signatures, components).select(
        "doc_id",
        "n_shingles",
        *alias_columns(component_id="component", kept="doc_id <=> component"),
    )


def compute_shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_on_whitespace(texts)
    # Zero-pad each text so that one shorter than the shingle width still produces a shingle.
    padded = np.zeros(len(words.hashes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.hashes)) + words.owners() * width] = words.hashes
    shingles = mix64(window_hashes(padded, width))
    starts = words.offsets[:-1] + np.arange(len(texts)) * width
    sets = []
    for start, n_words in zip(starts.tolist(), np.diff(words.offsets).tolist()):
        hashes = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def compute_signatures(
    sets: Sequence[np.ndarray], minhash: MinHashConfig
) -> np.ndarray:
    """Return one signature row per set, with a byte derived from its minimum under each hash ``(a * x + b) % 2 ** 32``."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    values = (np.concatenate(sets) >> 32).astype(np.uint32)
    coefficients = np.random.default_rng(minhash.seed).integers(
        2**32, size=(minhash.length, 2), dtype=np.uint32
    )
    minima = np.empty((minhash.length, len(starts)), np.uint32)
    hashed = np.empty_like(values)
    for row, (multiplier, increment) in zip(minima, coefficients):
        np.multiply(values, multiplier | 1, out=hashed)
        hashed += increment
        np.minimum.reduceat(hashed, starts, out=row)
    signatures = np.zeros((len(sets), minhash.length), np.uint8)
    signatures[sizes > 0] = mix64(minima.T.astype(np.uint64)) >> 56
    return signatures


def _set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _compute_chunk_signatures(minhash: MinHashConfig, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"].to_pylist()
    sets = compute_shingle_sets(texts, minhash.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "n_chars": [len(text) for text in texts],
        "n_shingles": [len(shingles) for shingles in sets],
        "set_id": [_set_id(shingles) for shingles in sets],
        "signature": [row.tobytes() for row in compute_signatures(sets, minhash)],
    }


def _assign_buckets(sets: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return a row per set and bucket shared with another document. The bucket's lowest ``set_no`` is its ``leader``."""
    banded = sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    band_values = F.substring(
        "signature", F.col("band") * minhash.band_rows + 1, minhash.band_rows
    )
    entries = banded.select(
        "set_no",
        "doc_id",
        "n_chars",
        "band",
        F.xxhash64("band", band_values).alias("bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        *alias_columns(leader="min(set_no)", is_shared="min(doc_id) < max(doc_id)")
    )
    return materialize(
        entries.join(
            prepare_lookup_table(buckets.filter("is_shared").drop("is_shared")),
            "bucket",
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components.withColumnRenamed("node", "doc_id")),
        "doc_id",
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _required_block_count(
    n_documents: Column, n_chars: Column, minhash: MinHashConfig
) -> Column:
    fill_ratio = F.greatest(
        n_documents / minhash.tile_documents, n_chars / minhash.tile_characters
    )
    return F.least(n_documents, F.ceil(fill_ratio))


def _build_leader_tiles(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Build first-pass tiles, each with one leader and a block of the sets for which it is among the most frequent leaders."""
    leader_counts = (
        members.filter("set_no != leader")
        .repartition("set_no")
        .groupBy("set_no", "n_chars", "leader")
        .count()
    )
    leader_rank = F.row_number().over(
        Window.partitionBy("set_no").orderBy(F.desc("count"), "leader")
    )
    top_leaders = materialize(
        leader_counts.withColumn("preference", leader_rank).filter(
            f"preference <= {_INITIAL_LEADER_COUNT}"
        )
    )
    block_counts = top_leaders.groupBy("leader").agg(
        _required_block_count(F.count("*"), F.sum("n_chars"), minhash).alias("blocks")
    )
    return (
        top_leaders.join(prepare_lookup_table(block_counts), "leader")
        .select(
            F.xxhash64("leader", F.pmod(F.xxhash64("set_no"), "blocks")).alias("tile"),
            F.explode(F.array("set_no", "leader")).alias("set_no"),
        )
        .distinct()
        .withColumns({"component": F.col("set_no"), "band": F.lit(None).cast("int")})
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with probe sets flagged by ``seeks``.

    Probes are the ``n_seeking`` sets outside the bucket's largest component. Every remaining edge has a probe endpoint.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        *alias_columns(size="count(*)", chars="sum(n_chars)")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        *alias_columns(
            largest="max(struct(size, chars, component)).component",
            n_seeking="sum(size) - max(size)",
        )
    )
    unresolved_members = members.join(
        prepare_lookup_table(buckets.filter("n_seeking > 0")), "bucket"
    )
    return materialize(
        unresolved_members.withColumn("seeks", F.expr("component != largest")).drop(
            "largest"
        )
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Prune buckets with more probes than fit in a tile, probing with hubs instead if they are fewer. No edge is lost."""
    is_oversized = F.col("n_seeking") > minhash.tile_documents
    oversized_bucket_members = members.filter(is_oversized)
    if not oversized_bucket_members.count():
        return members
    oversized_bucket_sets = sets.join(
        prepare_lookup_table(oversized_bucket_members.select("set_no").distinct()),
        "set_no",
    )
    linkable_members = oversized_bucket_members.join(
        prepare_lookup_table(
            _find_linkable_sets(oversized_bucket_sets, texts, minhash)
        ),
        "set_no",
    )
    probe_strategies = linkable_members.groupBy("bucket").agg(
        *alias_columns(by_hubs="count_if(is_hub) < count_if(seeks)")
    )
    pruned_members = linkable_members.join(
        prepare_lookup_table(probe_strategies), "bucket"
    ).withColumn("seeks", F.expr("if(by_hubs, is_hub, seeks)"))
    return members.filter(~is_oversized).union(
        materialize(pruned_members.select(members.columns))
    )


def _find_linkable_sets(
    sets: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the sets that could match another of ``sets``. Every such edge has an endpoint flagged ``is_hub``.

    Suppose a set has ``n`` shingles, ``u`` of which occur in no other set. Its intersection with a set that has ``v``
    unique shingles is at most ``n - u``, and their union is at least ``n + v``. So ``(n - u) / n`` meets the threshold
    for both endpoints of an edge, and the tighter bound ``(n - u) / (n + u)`` meets it for the one with ``u <= v``.
    """
    set_texts = texts.join(
        prepare_lookup_table(sets.select("doc_id", "set_no", "set_id")), "doc_id"
    )
    shingle_owners = map_chunks(
        set_texts, partial(_find_shingle_owners, minhash), "shingle long, set_no long"
    )
    owner_ranges = shingle_owners.groupBy("shingle").agg(
        *alias_columns(set_no="min(set_no)", last="max(set_no)")
    )
    unique_counts = (
        owner_ranges.filter(f"set_no = last AND set_no != {_MULTIPLE_OWNERS}")
        .groupBy("set_no")
        .agg(*alias_columns(u="count(*)"))
    )
    sizes = (
        sets.select("set_no", *alias_columns(n="n_shingles"))
        .join(unique_counts, "set_no", "left")
        .fillna(0, ["u"])
    )
    threshold_percent = minhash.threshold_percent
    return sizes.filter(f"100 * (n - u) >= {threshold_percent} * n").select(
        "set_no",
        *alias_columns(is_hub=f"100 * (n - u) >= {threshold_percent} * (n + u)"),
    )


def _find_shingle_owners(minhash: MinHashConfig, chunk: pa.RecordBatch) -> Columns:
    """Map each distinct shingle in a chunk to its only set, or ``_MULTIPLE_OWNERS``. Skip texts not matching ``set_id``."""
    sets = compute_shingle_sets(chunk["text"].to_pylist(), minhash.shingle_words)
    sets = [
        hashes if _set_id(hashes) == set_id else hashes[:0]
        for hashes, set_id in zip(sets, chunk["set_id"].to_pylist())
    ]
    owners = np.repeat(chunk["set_no"].to_numpy(), [len(hashes) for hashes in sets])
    shingles, first_indices, counts = np.unique(
        np.concatenate(sets), return_index=True, return_counts=True
    )
    return {
        "shingle": shingles.view(np.int64),
        "set_no": np.where(counts == 1, owners[first_indices], _MULTIPLE_OWNERS),
    }


def _build_remaining_tiles(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Build a grid of second-pass tiles per bucket, crossing blocks of its probe sets with blocks of all its sets."""
    grids = members.groupBy("bucket").agg(
        _required_block_count(
            F.count_if("seeks"), F.expr("sum(if(seeks, n_chars, 0))"), minhash
        ).alias("n_rows"),
        _required_block_count(F.count("*"), F.sum("n_chars"), minhash).alias(
            "n_columns"
        ),
    )
    grid_row = F.pmod(F.xxhash64("set_no"), "n_rows")
    grid_column = F.pmod(F.xxhash64("set_no"), "n_columns")
    zero = F.lit(0).cast("long")
    column_tiles = F.transform(
        F.sequence(zero, F.col("n_rows") - 1),
        lambda i: F.xxhash64("bucket", i, grid_column),
    )
    row_tiles = F.transform(
        F.sequence(zero, F.col("n_columns") - 1),
        lambda j: F.xxhash64("bucket", grid_row, j),
    )
    tiles = F.when(F.col("seeks"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return members.join(
        prepare_lookup_table(grids.filter("n_rows > 0")), "bucket"
    ).select(F.explode(tiles).alias("tile"), "set_no", "component", "band")


def _find_edges(
    tiles: DataFrame, sets: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return verified edges between components in each tile. Only texts that pass signature screening are shuffled."""
    tile_signatures = tiles.join(sets, "set_no")
    schema = "tile long, doc_id long, component long, signature binary"
    screened = materialize(
        map_partitions(
            _partition_by_tile(tile_signatures), partial(_screen_tiles, minhash), schema
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(screened.select("doc_id")), "doc_id", "left_semi"
    )
    candidates = _partition_by_tile(
        screened.join(candidate_texts.hint("merge"), "doc_id")
    )
    return map_partitions(
        candidates, partial(_verify_tiles, minhash), "left long, right long"
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch sorted input so that no tile is split across batches, yielding each batch with its tiles' row slices."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        tile_ids = batch["tile"].to_numpy()
        starts = [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist()]
        yield batch, list(map(slice, starts, starts[1:]))
        remainder = batch.slice(starts[-1])
    if remainder is not None:
        yield remainder, [slice(0, len(remainder))]


def _signature_matrix(batch: pa.RecordBatch, minhash: MinHashConfig) -> np.ndarray:
    return np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(
        -1, minhash.length
    )


def _screen_tiles(
    minhash: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Filter each tile to the members whose signature is similar to that of a member of another component."""
    for batch, tile_slices in _rebatch_by_tile(batches):
        signatures = _signature_matrix(batch, minhash)
        components = batch["component"].to_numpy()
        bands = batch["band"].to_pylist()
        keep_mask = np.zeros(len(batch), bool)
        for tile_slice in tile_slices:
            keep_mask[tile_slice] = _has_candidate_match(
                signatures[tile_slice],
                components[tile_slice],
                bands[tile_slice.start],
                minhash,
            )
        filtered_batch = batch.filter(keep_mask)
        yield dict(zip(filtered_batch.column_names, filtered_batch.columns))


def _has_candidate_match(
    signatures: np.ndarray,
    components: np.ndarray,
    band: int | None,
    minhash: MinHashConfig,
) -> np.ndarray:
    """Return a mask of members with a candidate match. If ``band`` is set, skip pairs that collide in an earlier band."""
    has_match = np.zeros(len(signatures), bool)
    for member in range(len(signatures) - 1):
        candidates = _find_candidate_matches(signatures, components, member, minhash)
        if band and len(candidates):
            is_equal = (signatures[candidates] == signatures[member]).reshape(
                len(candidates), minhash.bands, minhash.band_rows
            )
            candidates = candidates[~is_equal[:, :band].all(axis=2).any(axis=1)]
        if len(candidates):
            has_match[member] = has_match[candidates] = True
    return has_match


def _find_candidate_matches(
    signatures: np.ndarray, components: np.ndarray, member: int, minhash: MinHashConfig
) -> np.ndarray:
    """Return the indices after ``member`` that are in other components and meet the minimum signature agreement."""
    other_members = (
        np.flatnonzero(components[member + 1 :] != components[member]) + member + 1
    )
    return other_members[
        (signatures[other_members] == signatures[member]).sum(axis=1, dtype=np.int32)
        >= minhash.least_agreement
    ]


def _verify_tiles(
    minhash: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, tile_slices in _rebatch_by_tile(batches):
        edges = [
            edge
            for tile_slice in tile_slices
            for edge in _spanning_edges(batch[tile_slice], minhash)
        ]
        yield {
            "left": [left for left, _ in edges],
            "right": [right for _, right in edges],
        }


def _spanning_edges(
    tile: pa.RecordBatch, minhash: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield one edge for each merge of two components in a tile, based on exact Jaccard similarity."""
    doc_ids = tile["doc_id"].to_pylist()
    components = tile["component"].to_numpy().copy()
    signatures = _signature_matrix(tile, minhash)
    sets = compute_shingle_sets(tile["text"].to_pylist(), minhash.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    distinct_shingles, shingle_indices = np.unique(
        np.concatenate(sets), return_inverse=True
    )
    for member in range(len(doc_ids) - 1):
        candidates = _find_candidate_matches(signatures, components, member, minhash)
        if not len(candidates):
            continue
        in_member_set = np.zeros(len(distinct_shingles), bool)
        in_member_set[shingle_indices[offsets[member] : offsets[member + 1]]] = True
        cumulative_overlap = lengths_to_offsets(
            in_member_set[
                shingle_indices[ranges(offsets[candidates], sizes[candidates])]
            ]
        )
        intersection_sizes = np.diff(
            cumulative_overlap[lengths_to_offsets(sizes[candidates])]
        )
        union_sizes = sizes[member] + sizes[candidates] - intersection_sizes
        for neighbor in candidates[
            (intersection_sizes > 0)
            & (100 * intersection_sizes >= minhash.threshold_percent * union_sizes)
        ]:
            if components[neighbor] != components[member]:
                components[components == components[neighbor]] = components[member]
                yield doc_ids[member], doc_ids[neighbor]
