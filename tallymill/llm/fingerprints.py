"""Merkle trees of documents, in built-in expressions only.

A text is cut into sections at blank lines, and each section into paragraphs at line breaks. A paragraph is hashed
with SHA-256, a section hashes its paragraphs' hashes, and the root those of the sections. The cuts lose nothing, so
roots are equal exactly if the texts are. Where they are not, the branches that differ lead to the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.frames import let, coalesce_empty

SECTION_BREAK = "\n\n"
PARAGRAPH_BREAK = "\n"
_HASH_LENGTH = 64


def _hash_node(level: str, content: Column) -> Column:
    """The level's name keeps a paragraph that spells out hashes from passing as the node above them."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _paragraph_node(text: Column) -> Column:
    return F.struct(
        _hash_node("paragraph", text).alias("hash"), F.length(text).alias("n_chars")
    )


def _section_node(text: Column) -> Column:
    return let(
        F.transform(F.split(text, PARAGRAPH_BREAK), _paragraph_node),
        lambda paragraphs: F.struct(
            _hash_node("section", F.array_join(paragraphs["hash"], "")).alias("hash"),
            F.length(text).alias("n_chars"),
            paragraphs.alias("paragraphs"),
        ),
    )


def merkle_tree(text: str | Column) -> Column:
    """``root`` and ``sections``, each with ``hash``, ``n_chars`` and ``paragraphs`` of ``hash`` and ``n_chars``.

    A null text is the empty one: one section of one empty paragraph.
    """
    return let(
        F.transform(F.split(coalesce_empty(text), SECTION_BREAK), _section_node),
        lambda sections: F.struct(
            _hash_node("document", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        ),
    )


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``tree`` for each row, whether or not its id is null or repeated."""
    return docs.select("doc_id", merkle_tree("text").alias("tree"))


def _weighted_nodes(tree: Column) -> Column:
    """The root and the distinct paragraphs, each as its hash followed by its weight."""
    paragraphs = F.flatten(tree["sections"]["paragraphs"])
    leaves = F.transform(
        paragraphs, lambda leaf: F.concat(leaf["hash"], leaf["n_chars"].cast("string"))
    )
    return F.array_union(leaves, F.array(F.concat(tree["root"], F.lit("1"))))


def _total_weight(nodes: Column) -> Column:
    weights = F.transform(
        nodes, lambda node: F.substr(node, F.lit(_HASH_LENGTH + 1)).cast("long")
    )
    return F.aggregate(
        weights, F.lit(0).cast("long"), lambda total, weight: total + weight
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """The share of two texts' characters that lie in paragraphs that both have, from their trees alone.

    A repeated paragraph counts once. The root counts as one more character, so only equal texts reach 1.
    Very long texts are hashed whole, and an empty table gives no rows.
    """
    return let(
        F.array(_weighted_nodes(tree), _weighted_nodes(other)),
        lambda both: 2
        * _total_weight(F.array_intersect(both[0], both[1]))
        / _total_weight(F.flatten(both)),
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """The paragraphs by which two results of ``fingerprints`` differ. Neither text is needed.

    A row has ``doc_id``, ``change``, and ``section``, ``paragraph``, ``start`` (all from 0) and ``n_chars``: in the
    old text if it was ``removed``, in the new one if it was ``added``. A rewritten paragraph is both. Of a
    document on one side only, all is added or removed. If the same paragraphs were only put in another order or in
    other sections, there is one ``rearranged`` row without a place.

    Rows without an id cannot be paired and are left out. Of rows that share one, the one with the least root counts.
    """

    def versions(trees: DataFrame, name: str) -> DataFrame:
        return (
            trees.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.min_by("tree", "tree.root").alias(name))
        )

    changed = (
        versions(old, "old")
        .join(versions(new, "new"), "doc_id", "full")
        .filter("NOT old.root <=> new.root")
    )
    sides = changed.selectExpr(
        "doc_id",
        "stack(2, 'removed', old, 'added', new) AS (change, node)",
        "0L AS start",
    )
    sections = _diff_children(sides, "section", SECTION_BREAK, ["change"])
    paragraphs = _diff_children(
        sections, "paragraph", PARAGRAPH_BREAK, ["change", "section"]
    )
    edits = paragraphs.select(
        "doc_id", "change", "section", "paragraph", "start", "node.n_chars"
    )
    return (
        changed.select("doc_id")
        .join(edits, "doc_id", "left")
        .fillna({"change": "rearranged"})
    )


def _diff_children(
    parents: DataFrame, level: str, separator: str, parent_key: list[str]
) -> DataFrame:
    """Go down one level, and keep the nodes that one version has more often than the other."""
    children = parents.select(
        "doc_id",
        *parent_key,
        "start",
        F.posexplode(f"node.{level}s").alias(level, "node"),
    )
    extent = F.col("node.n_chars") + len(separator)
    siblings = Window.partitionBy("doc_id", *parent_key).orderBy(level)
    alike = Window.partitionBy("doc_id", "node.hash")
    own_side = Window.partitionBy("doc_id", "node.hash", "change")
    on_other_side = F.count("*").over(alike) - F.count("*").over(own_side)
    placed = children.select(
        "doc_id",
        *parent_key,
        level,
        "node",
        *alias_columns(
            start=F.col("start") + F.sum(extent).over(siblings) - extent,
            unmatched=F.row_number().over(own_side.orderBy(*parent_key, level))
            > on_other_side,
        ),
    )
    return placed.filter("unmatched")
