"""Group near-duplicate embeddings by exact cosine similarity, with int8 quantization as a prefilter.

Identical vectors are deduplicated into one *point*. Each label's points are hash-partitioned into blocks of bounded size
and quantized, and each pair of blocks forms a *tile*. A task multiplies a tile's int8 codes and emits the points that
could have a match in that tile, given the error bounds. Only these candidates are shuffled in full precision to verify
their pairs. Pairs are never shuffled: each task returns a link count per point and a spanning forest.

There are no false negatives. The trade-off is that the dot products and the replicated codes grow quadratically with the
number of points per label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.components import connected_components
from tallymill.llm.frames import prepare_lookup_table
from tallymill.llm.quantized import (
    QuantizedVectors,
    iter_candidate_pairs,
    quantize,
    rescale,
)
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

_TILE_KEY = ["space", "low", "high"]
# Per-point overhead in addition to the codes: an id, a scale and an error bound.
_BYTES_PER_POINT = 16
# At or above this fraction of candidate pairs, one matrix multiplication is cheaper than a dot product per pair.
_DENSE_FRACTION = 1 / 32


@dataclass(frozen=True)
class CosineDedupConfig:
    """The minimum cosine similarity for a link. ``block_bytes`` bounds task memory and does not affect results."""

    threshold: float = 0.98
    block_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1 or self.block_bytes < 1:
            raise ValueError(
                "needs a threshold from -1 to 1 and a positive block_bytes"
            )


def group_similar_embeddings(
    embeddings: DataFrame, config: CosineDedupConfig = CosineDedupConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label and dimension, and their double-precision cosine similarity is at
    least the threshold. Each group is a connected component, identified by its smallest id, which is the one kept.

    A row has no links if its id or label is null, or its vector is null, empty, zero, or has a null or non-finite
    element. A row with a null id has no component and is kept. Duplicate rows are linked to each other, and rows with
    the same id share a component. Vectors may have any length. Other columns are ignored, and empty input returns no
    rows.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "embedding", "label"
    ).withColumn("digest", _embedding_digest())
    points = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(*alias_columns(first_id="min(vec_id)", n_rows="count(*)"))
        .select(
            "*",
            *alias_columns(
                width="size(embedding)", point="monotonically_increasing_id()"
            ),
        )
    )
    candidates = materialize(_find_candidates(points, config))
    verified = materialize(
        points.select("point", "first_id", "n_rows", "embedding")
        .join(broadcast_if_small(candidates), "point")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_tile(tile, config.threshold),
            "point long, n_near long, left long, right long",
        )
    )

    neighbor_counts = prepare_lookup_table(
        verified.groupBy("point").agg(*alias_columns(n_near="sum(n_near)"))
    )
    degrees = points.join(neighbor_counts, "point", "left").withColumn(
        "n_links", F.expr("n_rows - 1 + coalesce(n_near, 0)")
    )
    linked_points = prepare_lookup_table(
        degrees.filter("n_links > 0").select("digest", "first_id", "n_links")
    )
    members = materialize(
        rows.join(linked_points, "digest", "left").select(
            "vec_id", "first_id", "n_links"
        )
    )
    edges = members.select(alias_columns(left="vec_id", right="first_id")).union(
        verified.select("left", "right")
    )
    components = broadcast_if_small(
        connected_components(edges).withColumnRenamed("node", "vec_id")
    )
    return members.join(components, "vec_id", "left").select(
        "vec_id",
        *alias_columns(
            n_links="coalesce(n_links, 0)",
            component_id="coalesce(component, vec_id)",
            kept="component IS NULL",
        ),
    )


def _embedding_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row cannot be linked."""
    is_finite = "forall(embedding, part -> coalesce(abs(part) < double('inf'), false))"
    is_valid = f"vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, part -> part != 0) AND {is_finite}"
    hashes = alias_columns(
        upper="xxhash64(1, label, embedding)", lower="xxhash64(2, embedding, label)"
    )
    return F.when(F.expr(is_valid), F.struct(hashes))


def _find_candidates(points: DataFrame, config: CosineDedupConfig) -> DataFrame:
    """Return each tile's candidate points with their ``block``. A ``space`` identifies a label and vector dimension."""
    n_blocks = f"least(count(*), ceil(count(*) * (width + {_BYTES_PER_POINT}) / {config.block_bytes}))"
    spaces = prepare_lookup_table(
        points.groupBy("label", "width").agg(
            *alias_columns(space="min(point)", n_blocks=n_blocks)
        )
    )
    schema = "space long, n_blocks long, block long, points binary, codes binary, scales binary, errors binary"
    blocks = (
        points.join(spaces, ["label", "width"])
        .select(
            "space",
            "n_blocks",
            *alias_columns(block="pmod(digest.upper, n_blocks)"),
            "point",
            "embedding",
        )
        .groupBy("space", "block")
        .applyInArrow(_pack_block, schema)
    )
    # Tiles are small but compute-heavy, so adaptive query execution must not coalesce these partitions by size.
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.withColumn("other", F.explode(F.expr("sequence(0L, n_blocks - 1)")))
        .select(
            "*",
            *alias_columns(low="least(block, other)", high="greatest(block, other)"),
        )
        .repartition(n_partitions, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _screen_tile(tile, config.threshold),
            "space long, low long, high long, block long, point long",
        )
    )


def _embedding_matrix(points: pa.Table) -> np.ndarray:
    return (
        points["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(points), -1)
    )


def _pack_block(block: pa.Table) -> pa.Table:
    arrays = {
        "points": block["point"].to_numpy(),
        **quantize(_embedding_matrix(block))._asdict(),
    }
    key_columns = {name: block[name][:1] for name in ("space", "n_blocks", "block")}
    return pa.table(
        key_columns | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _unpack_block(block: dict) -> tuple[np.ndarray, QuantizedVectors]:
    points = np.frombuffer(block["points"], np.int64)
    codes = np.frombuffer(block["codes"], np.int8).reshape(len(points), -1)
    return points, QuantizedVectors(
        codes,
        *(np.frombuffer(block[name], np.float32) for name in ("scales", "errors")),
    )


def _screen_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a tile's candidate points by comparing one packed block with itself, or two with each other."""
    points, blocks = zip(*map(_unpack_block, tile.to_pylist()))
    candidate_masks = [np.zeros(len(block_points), bool) for block_points in points]
    for rows, columns, _ in iter_candidate_pairs(
        blocks[0], blocks[1] if len(blocks) > 1 else None, threshold
    ):
        candidate_masks[0][rows] = candidate_masks[-1][columns] = True
    keys = tile.select([*_TILE_KEY, "block"]).take(
        np.repeat(range(len(tile)), [mask.sum() for mask in candidate_masks])
    )
    return keys.append_column(
        "point", pa.array(np.concatenate(points)[np.concatenate(candidate_masks)])
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """For each linked point in a tile, return the total row count of its neighbors and an edge to its component's root."""
    tile = tile.sort_by([("block", "ascending"), ("first_id", "ascending")])
    vectors = rescale(_embedding_matrix(tile))
    weights = tile["n_rows"].to_numpy()
    ids = tile["first_id"].to_numpy()
    high_start = np.searchsorted(tile["block"].to_numpy(), tile["high"][0].as_py())
    blocks = (
        (quantize(vectors[:high_start]), quantize(vectors[high_start:]))
        if high_start
        else (quantize(vectors), None)
    )
    n_near = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns, candidate_mask in iter_candidate_pairs(*blocks, threshold):
        columns = columns + high_start
        is_linked = _meets_threshold(
            vectors[rows], vectors[columns], candidate_mask, threshold
        )
        n_near[rows] += is_linked @ weights[columns]
        n_near[columns] += weights[rows] @ is_linked
        left, right = np.nonzero(is_linked & (roots[rows, None] != roots[columns]))
        roots = _union_components(roots, rows[left], columns[right])
    return pa.table(
        {"point": tile["point"], "n_near": n_near, "left": ids, "right": ids[roots]}
    ).filter(n_near > 0)


def _meets_threshold(
    left: np.ndarray, right: np.ndarray, candidate_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the candidate pairs whose double-precision cosine similarity meets the threshold."""
    rows, columns = np.nonzero(candidate_mask)
    is_dense = len(rows) >= _DENSE_FRACTION * candidate_mask.size
    dot_products = (
        (left @ right.T)[candidate_mask]
        if is_dense
        else np.vecdot(left[rows], right[columns])
    )
    norm_products = (
        np.linalg.norm(left, axis=1)[rows] * np.linalg.norm(right, axis=1)[columns]
    )
    is_linked = candidate_mask.copy()
    is_linked[candidate_mask] = dot_products / norm_products >= threshold
    return is_linked


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return each node's root, the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
