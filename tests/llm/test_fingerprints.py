from hashlib import sha256

from pyspark.sql import functions as F
from pytest import approx

from tallymill.llm.fingerprints import (
    compute_fingerprints,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents, table
from tests.support import records, values


def digest(level: str, parts) -> str:
    return sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()


def reference_merkle_root(text: str | None) -> str:
    sections = [
        [digest("paragraph", line) for line in section.split("\n")]
        for section in (text or "").split("\n\n")
    ]
    return digest("document", (digest("section", leaves) for leaves in sections))


def roots(docs_df) -> list[str]:
    return [row["tree"]["root"] for row in records(compute_fingerprints(docs_df))]


def test_merkle_roots_match_reference_on_edge_case_rows(spark):
    assert roots(edge_case_documents(spark)) == [
        reference_merkle_root(text) for _, text in EDGE_CASE_ROWS
    ]
    assert roots(documents(spark, [])) == []


def test_merkle_root_is_sensitive_to_line_breaks_and_order(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        "\n\n\n",
        "ab",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\n\n\nb",
        "a\nb\n",
        "a\r\nb",
        reference_merkle_root("ab"),
    ]
    assert len(set(roots(documents(spark, texts)))) == len(texts)


def test_similarity_is_fraction_of_characters_in_shared_paragraphs(spark):
    cases = [
        ("aaaaaa\nbb", "aaaaaa\nbb", 1),
        (None, "", 1),
        ("aaaaaa\nbb", "aaaaaa\n\ncccc", 12 / 20),
        ("aaaaaa\nbb", "bb\naaaaaa\nbb", 16 / 18),
        ("a\n", "b\n", 0),
        ("", "b", 0),
    ]
    trees_df = (
        table(spark, cases, "a string, b string, expected double")
        .select(*map(merkle_tree, "ab"))
        .toDF("a", "b")
    )
    actual = trees_df.select(
        tree_similarity(F.col("a"), F.col("b")), tree_similarity(F.col("b"), F.col("a"))
    ).collect()
    assert [tuple(row) for row in actual] == [
        approx((expected, expected)) for *_, expected in cases
    ]


def test_tree_diff_locates_edited_paragraphs(spark):
    old_rows = [
        (1, "title\n\nöne\ntwo\n\nend"),
        (2, "same"),
        (3, "a\nb"),
        (4, "gone"),
        (6, "x\ny"),
        (None, "lost"),
    ]
    new_rows = [
        (1, "news\n\ntitle\n\nöne\n2\n\nend"),
        (2, "same"),
        (2, "same"),
        (3, "b\na"),
        (5, None),
        (6, "x\ny\nx"),
    ]
    edits_df = locate_edits(
        compute_fingerprints(table(spark, old_rows)),
        compute_fingerprints(table(spark, new_rows)),
    )
    assert values(edits_df, "doc_id change section paragraph start n_chars") == [
        (1, "added", 0, 0, 0, 4),
        (1, "added", 2, 1, 17, 1),
        (1, "removed", 1, 1, 11, 3),
        (3, "rearranged", None, None, None, None),
        (4, "removed", 0, 0, 0, 4),
        (5, "added", 0, 0, 0, 0),
        (6, "added", 0, 2, 4, 1),
    ]
