"""Merkle manifest for a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each dataset partition (``part``), such as a language, has its own Merkle tree with one leaf per row. The roots of these
trees, the *subroots*, are the leaves of a top-level tree. Texts are hashed map-side, so only digests are shuffled, and
row numbering and tree construction are distributed across tasks regardless of partition size.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, quoted
from tallymill.llm.frames import prepare_lookup_table
from tallymill.llm.postorder_log import (
    PROOF_SCHEMA,
    Forest,
    ForestPrefix,
    TreeShape,
    build_forest,
    compute_root_from_proof,
)
from tallymill.operators.ordering import with_global_row_number
from tallymill.operators.series import sum_by_keys
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small
from tallymill.runtime.storage import Storage


@dataclass(frozen=True)
class ManifestLayout:
    """The string and integer columns hashed into each leaf, and which of them is the partition column."""

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    part_by: str = "lang"

    def __post_init__(self) -> None:
        if not {"doc_id", self.part_by} <= set(self.columns):
            raise ValueError("the columns must include doc_id and part_by")

    def leaf(self) -> Column:
        """Return the row's SHA-256 digest, encoding each value as ``<byte length>:<value>``, or ``-`` if null."""
        values = (F.col(quoted(name)).cast("string") for name in self.columns)
        encoded_values = (
            F.coalesce(
                F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
            )
            for v in values
        )
        return F.sha2(F.concat(*encoded_values), 256)


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest. ``entries`` holds each row's ``doc_id``, ``leaf``, and ``tree`` and ``index`` in the ``forest``.

    ``parts`` holds each ``part`` with its ``tree``, ``n_leaves`` and ``subroot``, and the ``root`` of the ``top`` tree.
    """

    layout: ManifestLayout
    entries: DataFrame
    parts: DataFrame
    forest: Forest
    top: Forest

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. Metadata is written last, so a partial write cannot be loaded."""
        tables = self.entries, self.parts, self.forest.segments, self.top.segments
        for name, table in zip(_TABLES, tables, strict=True):
            table.write.parquet(f"{folder}/{name}")
        tier_counts = [self.forest.n_tiers, self.top.n_tiers]
        metadata = {
            "layout": asdict(self.layout),
            "shape": asdict(self.forest.shape),
            "tiers": tier_counts,
        }
        Storage(self.entries.sparkSession, folder).create_text(
            f"{folder}/manifest.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = json.loads(
            Storage(spark, folder).read_text(f"{folder}/manifest.json")
        )
        entries, parts, *segment_tables = (
            spark.read.parquet(f"{folder}/{name}") for name in _TABLES
        )
        forests = (
            Forest(segments, n_tiers, TreeShape(**metadata["shape"]))
            for segments, n_tiers in zip(segment_tables, metadata["tiers"])
        )
        layout = ManifestLayout(
            tuple(metadata["layout"]["columns"]), metadata["layout"]["part_by"]
        )
        return cls(layout, entries, parts, *forests)


_TABLES = ("entries", "parts", "forest", "top")


def build_manifest(
    docs: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest of all rows in ``docs``. Leaves sort by ``doc_id`` and partitions bytewise, ascending, nulls first.

    Null is distinct from every value, including the empty string, and rows with a null partition value form their own
    partition. Every row becomes a leaf, including duplicates; rows that share an id are ordered by digest. Long texts
    are not truncated. Columns outside the layout are ignored. Empty input yields no entries, partitions or root.
    """
    leaves, part_ranges = _number_leaves(_hash_rows(docs, layout))
    trees = with_global_row_number(part_ranges, ["part"], "tree")
    return _build_from_entries(
        _assign_to_trees(leaves, trees, "serial - first"), trees, layout, shape
    )


def extend_manifest(manifest: Manifest, docs: DataFrame) -> Manifest:
    """Add ``docs`` incrementally, matching a full ``build_manifest`` run without reading the existing rows' texts.

    Rows that sort after the existing rows of their partition are appended: only the new rows are sorted, and only the
    last, incomplete segment of each tier in the existing log is rebuilt. A row with an earlier id also shifts the
    subsequent leaves in its partition. New partitions are allowed. Rows are handled as in ``build_manifest``, so a row
    already in the manifest becomes a second leaf, and empty input is a no-op. The result depends on the original
    manifest's tables; call ``save`` to get a standalone copy.
    """
    new_leaves = materialize(_hash_rows(docs, manifest.layout))
    min_new_keys = prepare_lookup_table(
        new_leaves.groupBy(*alias_columns(own="part")).agg(
            *alias_columns(first_added="min(struct(doc_id, leaf))")
        )
    )
    existing_entries = manifest.entries.join(
        broadcast_if_small(manifest.parts.select("tree", "part")), "tree"
    )
    existing_entries = existing_entries.join(
        min_new_keys, F.expr("part <=> own"), "left"
    )
    is_unchanged = F.expr("first_added IS NULL OR struct(doc_id, leaf) <= first_added")
    unchanged_entries = existing_entries.filter(is_unchanged)
    leaves, part_ranges = _number_leaves(
        existing_entries.filter(~is_unchanged)
        .select(new_leaves.columns)
        .union(new_leaves)
    )
    unchanged_counts = unchanged_entries.groupBy("part").agg(
        *alias_columns(
            earlier_tree="min(tree)", n_settled="count(*)", n_leaves="count(*)"
        )
    )
    trees = with_global_row_number(
        materialize(sum_by_keys(["part"], unchanged_counts, part_ranges)),
        ["part"],
        "tree",
    )

    tree_mapping = broadcast_if_small(
        trees.filter("n_settled > 0").select("earlier_tree", "tree", "n_leaves")
    )
    segments = manifest.forest.segments.withColumnRenamed("tree", "earlier_tree").drop(
        "n_leaves"
    )
    prefix = ForestPrefix(
        segments.join(tree_mapping, "earlier_tree").drop("earlier_tree"),
        trees.select("tree", "n_settled"),
    )
    entries = _assign_to_trees(
        unchanged_entries.select(*new_leaves.columns, "index"), trees, "index"
    ).union(_assign_to_trees(leaves, trees, "n_settled + serial - first"))
    return _build_from_entries(
        entries, trees, manifest.layout, manifest.forest.shape, prefix
    )


def _hash_rows(docs: DataFrame, layout: ManifestLayout) -> DataFrame:
    return docs.select(
        alias_columns(
            part=F.col(quoted(layout.part_by)),
            doc_id="bigint(doc_id)",
            leaf=layout.leaf(),
        )
    )


def _number_leaves(hashed_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with a global ``serial`` number, and each partition's ``first`` number and ``n_leaves``."""
    # A materialized unique id breaks ties, so the sort can spread many identical rows across tasks without skew.
    rows_with_id = materialize(
        hashed_rows.withColumn("serial", F.monotonically_increasing_id())
    )
    leaves = with_global_row_number(
        rows_with_id, ["part", "doc_id", "leaf", "serial"], "serial"
    )
    return leaves, leaves.groupBy("part").agg(
        *alias_columns(first="min(serial)", n_leaves="count(*)")
    )


def _assign_to_trees(leaves: DataFrame, trees: DataFrame, index_sql: str) -> DataFrame:
    joined = leaves.join(
        broadcast_if_small(trees.withColumnRenamed("part", "own")),
        F.expr("part <=> own"),
    )
    return joined.select(
        "doc_id", "leaf", "tree", "n_leaves", *alias_columns(index=index_sql)
    )


def _build_from_entries(
    entries: DataFrame,
    trees: DataFrame,
    layout: ManifestLayout,
    shape: TreeShape,
    prefix: ForestPrefix | None = None,
) -> Manifest:
    n_trees, max_leaves = trees.agg(F.count("*"), F.max("n_leaves")).first()
    forest = build_forest(
        entries.withColumnRenamed("leaf", "digest"), max_leaves or 0, shape, prefix
    )
    subroots = forest.roots().select(
        alias_columns(index="tree", digest="digest", tree="0L", n_leaves=f"{n_trees}L")
    )
    top = build_forest(subroots, n_trees, shape)
    root = F.lit(top.roots().agg(F.max("digest")).first()[0]).cast("string")
    parts = trees.join(forest.roots(), "tree").select(
        "part", "tree", "n_leaves", *alias_columns(subroot="digest", root=root)
    )
    return Manifest(layout, entries.drop("n_leaves"), materialize(parts), forest, top)


def add_proofs(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to some or all manifest entries. Verify with ``compute_root_from_proof``.

    If ``entries`` has no ``leaf`` column, it is read from the log, which avoids shuffling it.
    """
    subroots = manifest.parts.select(alias_columns(index="tree", tree="0L"))
    empty_root_proof = manifest.top.roots().withColumn(
        "proof", F.array().cast(PROOF_SCHEMA)
    )
    subroot_proofs = manifest.top.proofs(subroots, empty_root_proof).select(
        *alias_columns(tree="index"), "proof"
    )
    roots = broadcast_if_small(manifest.parts.select("tree", "subroot", "root"))
    return manifest.forest.proofs(
        entries.join(roots, "tree"),
        subroot_proofs,
        None if "leaf" in entries.columns else "leaf",
    )


def audit_dataset(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of the dataset, returning each entry as in ``add_proofs`` plus ``folded_root`` and ``verified``.

    ``folded_root`` is recomputed from the copy's leaf for the entry's id, and is null if the id is missing. If several
    rows share the id, an unchanged row is preferred, falling back to the one with the smallest digest. Use
    ``find_unlisted_rows`` to detect added rows.
    """
    actual_leaves = materialize(
        docs.select(
            alias_columns(found_id="bigint(doc_id)", leaf=manifest.layout.leaf())
        )
    )
    min_leaves, duplicate_id_rows = _min_leaf_by_id(actual_leaves)
    entries_to_verify = (
        manifest.entries.join(
            prepare_lookup_table(duplicate_id_rows.select(alias_columns(same="leaf"))),
            F.expr("leaf = same"),
            "left",
        )
        .join(broadcast_if_small(min_leaves), F.expr("doc_id <=> found_id"), "left")
        .select(
            *manifest.entries.drop("leaf").columns,
            *alias_columns(found_leaf="coalesce(same, least)"),
        )
    )
    entry_columns = ["tree", *manifest.entries.drop("tree").columns]
    with_proofs = add_proofs(manifest, entries_to_verify).select(
        *entry_columns, "found_leaf", "subroot", "root", "proof"
    )
    with_computed_root = with_proofs.withColumn(
        "folded_root", compute_root_from_proof("found_leaf", "proof")
    )
    return with_computed_root.withColumn("verified", F.expr("folded_root <=> root"))


def _min_leaf_by_id(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the minimum leaf (``least``) per ``found_id``, and the distinct rows whose id is duplicated.

    Duplicates are detected from the id column alone, which avoids shuffling the digests of rows with unique ids.
    """
    duplicate_ids = prepare_lookup_table(
        leaves.groupBy(*alias_columns(shared_id="found_id"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    join_condition = F.expr("found_id <=> shared_id")
    duplicate_id_rows = materialize(
        leaves.join(duplicate_ids, join_condition, "left_semi").distinct()
    )
    unique_id_rows = leaves.join(
        duplicate_ids, join_condition, "left_anti"
    ).withColumnRenamed("leaf", "least")
    return (
        unique_id_rows.unionByName(
            duplicate_id_rows.groupBy("found_id").agg(*alias_columns(least="min(leaf)"))
        ),
        duplicate_id_rows,
    )


def find_unlisted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of new or modified rows that are not in the manifest."""
    return docs.select("doc_id", *alias_columns(leaf=manifest.layout.leaf())).join(
        manifest.entries, "leaf", "left_anti"
    )
