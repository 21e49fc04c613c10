"""Merkle trees stored as append-only logs, with each node written immediately after its last child.

This is postorder, so a node's position can be computed from the sizes of the preceding subtrees and the log needs no
pointers. Trees are built in *segments*: aligned runs of nodes that each form a whole subtree and are logged
independently. The roots of one tier of segments are the inputs of the next tier.

Digests are lowercase hex SHA-256. A parent is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.batches import (
    Columns,
    to_list_array,
    map_partitions,
    lengths_to_offsets,
    ranges,
)
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

PROOF_SCHEMA = "array<struct<before string, after string>>"
"""One entry per level, from leaf to root: the concatenated digests of the left siblings and of the right siblings."""


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``arity`` children per node and ``segment_levels`` levels per segment.

    ``segment_levels`` does not affect the digests.
    """

    arity: int = 8
    segment_levels: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.segment_levels < 1:
            raise ValueError("needs arity >= 2 and segment_levels >= 1")

    @property
    def segment_inputs(self) -> int:
        return self.arity**self.segment_levels

    def height(self, n_leaves: int) -> int:
        """Return the number of levels above the leaves."""
        return next(level for level in range(64) if self.arity**level >= n_leaves)

    def position(self, level: int, index: np.ndarray, n_leaves: int) -> np.ndarray:
        """Return the zero-based positions of the given nodes in the tree's log.

        A node is preceded by all full subtrees, of any height, that end before its last leaf, and then by the one node
        on each lower level that the same leaf completes.
        """
        last_leaf = np.minimum((index + 1) * self.arity**level, n_leaves) - 1
        return (
            sum(
                last_leaf // self.arity**height
                for height in range(self.height(n_leaves) + 1)
            )
            + level
        )

    def append_all(self, inputs: Sequence[str], levels: int) -> list[str]:
        """Build the postorder log of a subtree with ``levels`` levels above ``inputs``.

        The last sibling group on each level gets a parent even if it is incomplete.
        """
        log = []
        pending_by_level = [[] for _ in range(levels)]
        for n_appended, digest in enumerate(inputs, 1):
            log.append(digest)
            for siblings in pending_by_level:
                siblings.append(log[-1])
                if len(siblings) < self.arity and n_appended < len(inputs):
                    break
                log.append(sha256("".join(siblings).encode()).hexdigest())
                siblings.clear()
        return log

    def segment_height(self, tier: int, n_leaves: int) -> int:
        """Return the number of levels a segment adds. Tiers above a small tree's root just pass that root through."""
        return min(
            max(self.height(n_leaves) - tier * self.segment_levels, 0),
            self.segment_levels,
        )


@dataclass(frozen=True)
class Forest:
    """Merkle trees stored as one row per (``tree``, ``tier``, ``segment``) with ``n_leaves``, ``n_inputs``, ``log``."""

    segments: DataFrame
    n_tiers: int
    shape: TreeShape

    def _tier(self, tier: int) -> DataFrame:
        return self.segments.filter(F.col("tier") == tier)

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``, the last entry in its log."""
        return self._tier(self.n_tiers - 1).select(
            "tree", *alias_columns(digest="element_at(log, -1)")
        )

    def nodes(self) -> DataFrame:
        """Return one row per node: ``tree``, ``position`` in the tree's full log, ``level`` and ``digest``."""
        schema = "tree long, position long, level int, digest string"
        return _map_segments(self.segments, partial(_extract_nodes, self.shape), schema)

    def proofs(
        self, requested: DataFrame, root_proofs: DataFrame, digest_as: str | None = None
    ) -> DataFrame:
        """Add an inclusion ``proof`` to each ``requested`` leaf (``tree``, ``index``), dropping duplicate rows.

        Each proof is extended with the ``proof`` for its ``tree`` in ``root_proofs``. Proofs are assembled from the top
        tier down, so the suffix shared by a segment's leaves is shuffled once and per-leaf proofs are never shuffled.
        That suffix is built for every segment so that ``requested`` is evaluated only once. If ``digest_as`` is set,
        the leaf's own digest is read from the log into a column of that name.
        """
        suffixes = root_proofs.select("tree", *alias_columns(segment="0L"), "proof")
        for tier in range(self.n_tiers - 1, 0, -1):
            child_segments = self._tier(tier - 1).select(
                "tree", *alias_columns(index="segment")
            )
            suffixes = self._proofs_in(
                tier, child_segments, suffixes
            ).withColumnRenamed("index", "segment")
        return self._proofs_in(0, requested, suffixes, digest_as)

    def _proofs_in(
        self,
        tier: int,
        requested: DataFrame,
        suffixes: DataFrame,
        digest_as: str | None = None,
    ) -> DataFrame:
        segment = alias_columns(segment=f"index DIV {self.shape.segment_inputs}")
        requests_by_segment = requested.groupBy("tree", *segment).agg(
            F.collect_set(F.struct("*")).alias("wanted")
        )
        segments = self._tier(tier).join(
            requests_by_segment.hint("merge"), ["tree", "segment"]
        )
        segments = segments.join(suffixes.hint("merge"), ["tree", "segment"])
        added_fields = (
            f"{digest_as} string, proof {PROOF_SCHEMA}"
            if digest_as
            else f"proof {PROOF_SCHEMA}"
        )
        return _map_segments(
            segments,
            partial(_extract_proofs, self.shape, digest_as),
            f"{requested.schema.toDDL()}, {added_fields}",
        )


@dataclass(frozen=True)
class ForestPrefix:
    """The ``segments`` of a previous forest, for reuse in an incremental build.

    ``settled`` holds ``n_settled``, the number of unchanged leading leaves in each ``tree``. A segment that covers only
    those leaves is a full subtree, so later leaves cannot change it.
    """

    segments: DataFrame
    settled: DataFrame

    def finished(self, tier: int, shape: TreeShape) -> DataFrame:
        return self._select(
            self.segments.filter(F.col("tier") == tier), self._is_finished(tier, shape)
        )

    def unfinished(self, inputs: DataFrame, tier: int, shape: TreeShape) -> DataFrame:
        return self._select(inputs, ~self._is_finished(tier, shape))

    def _select(self, df: DataFrame, condition: Column) -> DataFrame:
        return (
            df.join(broadcast_if_small(self.settled), "tree")
            .filter(condition)
            .drop("n_settled")
        )

    @staticmethod
    def _is_finished(tier: int, shape: TreeShape) -> Column:
        return F.expr(f"segment < n_settled DIV {shape.segment_inputs ** (tier + 1)}")


def build_forest(
    leaves: DataFrame,
    max_leaves: int,
    shape: TreeShape,
    prefix: ForestPrefix | None = None,
) -> Forest:
    """Build a forest from ``leaves``: ``tree``, ``n_leaves`` (up to ``max_leaves``), zero-based ``index``, ``digest``.

    Finished segments from ``prefix`` are reused, so their inputs are not shuffled or hashed again.
    """
    schema = "tree long, n_leaves long, tier int, segment long, n_inputs int, log array<string>"
    tiers, inputs = [], leaves
    for tier in range(max(-(-shape.height(max_leaves) // shape.segment_levels), 1)):
        inputs = inputs.withColumn(
            "segment", F.expr(f"index DIV {shape.segment_inputs}")
        )
        pending = prefix.unfinished(inputs, tier, shape) if prefix else inputs
        grouped_inputs = pending.groupBy("tree", "n_leaves", "segment").agg(
            *alias_columns(
                inputs="sort_array(collect_list(struct(index, digest))).digest"
            )
        )
        new_segments = materialize(
            _map_segments(grouped_inputs, partial(_build_segment, shape, tier), schema)
        )
        tiers.append(
            new_segments.unionByName(prefix.finished(tier, shape))
            if prefix
            else new_segments
        )
        inputs = tiers[-1].select(
            "tree",
            "n_leaves",
            *alias_columns(index="segment", digest="element_at(log, -1)"),
        )
    return Forest(reduce(DataFrame.union, tiers), len(tiers), shape)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf digest and its proof. The result is null if the leaf is null."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def siblings_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _map_segments(
    segments: DataFrame, func: partial[Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each segment row, passed as an Arrow struct scalar."""
    return map_partitions(
        segments,
        lambda batches: (
            func(row) for batch in batches for row in batch.to_struct_array()
        ),
        schema,
    )


def _build_segment(shape: TreeShape, tier: int, run: pa.StructScalar) -> Columns:
    fields = run.as_py()
    inputs = fields.pop("inputs")
    log = shape.append_all(inputs, shape.segment_height(tier, fields["n_leaves"]))
    return {
        name: [value]
        for name, value in (
            fields | {"tier": tier, "n_inputs": len(inputs), "log": log}
        ).items()
    }


def _extract_nodes(shape: TreeShape, segment: pa.StructScalar) -> Columns:
    tier, segment_index, n_inputs, n_leaves = (
        segment[name].as_py() for name in ("tier", "segment", "n_inputs", "n_leaves")
    )
    local_positions, positions, levels = [], [], []
    # Skip the inputs of higher tiers: they are the roots of the tier below and are emitted there.
    for local_level in range(min(tier, 1), shape.segment_height(tier, n_leaves) + 1):
        level = tier * shape.segment_levels + local_level
        indexes = np.arange(-(-n_inputs // shape.arity**local_level))
        first_index = segment_index * shape.segment_inputs // shape.arity**local_level
        local_positions += shape.position(local_level, indexes, n_inputs).tolist()
        positions += shape.position(level, first_index + indexes, n_leaves).tolist()
        levels += [level] * len(indexes)
    digests = segment["log"].values.take(pa.array(local_positions, pa.int64()))
    return {
        "tree": pa.repeat(segment["tree"], len(local_positions)),
        "position": positions,
        "level": levels,
        "digest": digests,
    }


def _extract_proofs(
    shape: TreeShape, digest_as: str | None, segment: pa.StructScalar
) -> Columns:
    """Return a segment's requested inputs with their proofs, reading siblings from the log by computed position."""
    tier, n_inputs, n_leaves = (
        segment[name].as_py() for name in ("tier", "n_inputs", "n_leaves")
    )
    log, requested, suffix = (
        segment[name].values for name in ("log", "wanted", "proof")
    )
    input_indexes = requested.field("index").to_numpy() % shape.segment_inputs
    steps = []

    def concat_siblings(level: int, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        siblings = log.take(
            shape.position(level, ranges(starts, stops - starts), n_inputs)
        )
        return pc.binary_join(
            to_list_array(lengths_to_offsets(stops - starts), siblings),
            pa.scalar("", log.type),
        )

    for level in range(shape.segment_height(tier, n_leaves)):
        nodes = input_indexes // shape.arity**level
        group_starts = nodes - nodes % shape.arity
        group_stops = np.minimum(
            group_starts + shape.arity, -(-n_inputs // shape.arity**level)
        )
        sides = concat_siblings(level, group_starts, nodes), concat_siblings(
            level, nodes + 1, group_stops
        )
        steps.append(pa.StructArray.from_arrays(sides, fields=list(suffix.type)))
    steps += [pa.repeat(step, len(input_indexes)) for step in suffix]
    input_major_order = (
        np.arange(len(steps) * len(input_indexes))
        .reshape(len(steps), len(input_indexes))
        .T.ravel()
    )
    proofs = to_list_array(
        np.arange(len(input_indexes) + 1) * len(steps),
        pa.concat_arrays([suffix[:0], *steps]).take(input_major_order),
    )
    digests = (
        {digest_as: log.take(shape.position(0, input_indexes, n_inputs))}
        if digest_as
        else {}
    )
    return (
        {field.name: requested.field(field.name) for field in requested.type}
        | digests
        | {"proof": proofs}
    )
