from collections import defaultdict
from hashlib import sha256
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallymill.llm.manifest import (
    Manifest,
    audit_dataset,
    build_manifest,
    extend_manifest,
    add_proofs,
    find_unlisted_rows,
)
from tallymill.llm.postorder_log import (
    TreeShape,
    compute_root_from_proof,
    siblings_digest,
)
from tallymill.runtime.sizing import BROADCAST_THRESHOLD_KEY
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_CONF,
    executed_plan_nodes,
    collect_by_key,
    session_settings,
    values,
)

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
COLUMNS = "doc_id leaf subroot root proof_sha256"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [
                digest(*nodes[start : start + arity])
                for start in range(0, len(nodes), arity)
            ]
        )
    return levels


def postorder(
    levels: list[list[str]], arity: int, level: int, index: int = 0
) -> list[tuple[int, int]]:
    children = (
        range(index * arity, min((index + 1) * arity, len(levels[level - 1])))
        if level
        else ()
    )
    return [
        *(
            node
            for child in children
            for node in postorder(levels, arity, level - 1, child)
        ),
        (level, index),
    ]


def merkle_proof_path(
    levels: list[list[str]], index: int, arity: int
) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        group_start = index - index % arity
        steps.append(
            (
                "".join(nodes[group_start:index]),
                "".join(nodes[index + 1 : group_start + arity]),
            )
        )
        index //= arity
    return steps


def reference_manifest(rows, arity: int = 8) -> list[tuple]:
    """Return (row, subroot, root, proof path) for each row, using Merkle trees built level by level."""
    partitions = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        partitions[row[2] is not None, (row[2] or "").encode()].append(row)
    trees = [
        (tree_rows, build_merkle_levels(list(map(leaf_of, tree_rows)), arity))
        for _, tree_rows in sorted(partitions.items())
    ]
    top_levels = build_merkle_levels([levels[-1][0] for _, levels in trees], arity)
    return [
        (
            row,
            levels[-1][0],
            top_levels[-1][0],
            merkle_proof_path(levels, index, arity)
            + merkle_proof_path(top_levels, tree_index, arity),
        )
        for tree_index, (tree_rows, levels) in enumerate(trees)
        for index, row in enumerate(tree_rows)
    ]


def assert_matches_reference_manifest(
    docs, rows, shape: TreeShape = TreeShape()
) -> None:
    assert_manifest_verifies(build_manifest(docs, shape=shape), docs, rows)


def assert_manifest_verifies(manifest: Manifest, docs, rows) -> None:
    audit_df = audit_dataset(manifest, docs).withColumn(
        "proof_sha256", siblings_digest("proof")
    )
    expected = [
        (row[0], leaf_of(row), subroot, root, digest(*map("".join, path)), True)
        for row, subroot, root, path in reference_manifest(
            rows, manifest.forest.shape.arity
        )
    ]
    assert sorted(values(audit_df, f"{COLUMNS} verified"), key=str) == sorted(
        expected, key=str
    )


def corpus(rows_per_lang: dict) -> list[tuple]:
    rng = Random(1)
    langs = [lang for lang, n_rows in rows_per_lang.items() for _ in range(n_rows)]
    rng.shuffle(langs)
    return [
        (3 * i - 50, "web", lang, i, random_text(rng, 3))
        for i, lang in enumerate(langs)
    ]


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_log_order_and_computed_positions_match_postorder_traversal(arity):
    shape = TreeShape(arity)
    for n_leaves in [*range(1, 83), 511, 512, 513]:
        levels = build_merkle_levels([digest(str(i)) for i in range(n_leaves)], arity)
        order = postorder(levels, arity, len(levels) - 1)
        assert shape.append_all(levels[0], shape.height(n_leaves)) == [
            levels[level][index] for level, index in order
        ]
        assert [
            shape.position(level, np.int64(index), n_leaves) for level, index in order
        ] == list(range(len(order)))


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(8, 1), TreeShape(3, 2)], ids=str
)
def test_roots_and_proofs_match_reference_regardless_of_segment_size(spark, shape):
    rows_per_lang = {
        None: 1,
        "": 2,
        "Z": 7,
        "a": 8,
        "de": 9,
        "en": 513,
        "es": 64,
        "fr": 65,
        "￮": 1,
        "😀": 73,
    }
    rows = corpus(rows_per_lang)
    with session_settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert_matches_reference_manifest(
            table(spark, rows, DOCUMENT_SCHEMA), rows, shape
        )


def test_segments_form_single_append_only_log(spark):
    rows, shape = corpus({"en": 150}), TreeShape(8, 1)
    before, after = (
        values(
            build_manifest(
                table(spark, input_rows, DOCUMENT_SCHEMA), shape=shape
            ).forest.nodes(),
            "position level digest",
        )
        for input_rows in (rows[:100], rows)
    )
    levels = build_merkle_levels(list(map(leaf_of, rows)), 8)
    assert after == [
        (position, level, levels[level][i])
        for position, (level, i) in enumerate(postorder(levels, 8, 3))
    ]
    assert before[:-3] == after[: len(before) - 3]


def test_extend_manifest_rebuilds_only_incomplete_segments(spark, tmp_path):
    rows = corpus({"en": 150})
    build_manifest(
        table(spark, rows[:140], DOCUMENT_SCHEMA), shape=TreeShape(8, 1)
    ).save(str(tmp_path / "first"))
    extended = extend_manifest(
        Manifest.load(spark, str(tmp_path / "first")),
        table(spark, rows[140:], DOCUMENT_SCHEMA),
    )
    new_files = [
        path
        for path in extended.forest.segments.inputFiles()
        if tmp_path.name not in path
    ]
    log_files = [
        path for path in new_files if "log" in pq.read_schema(urlparse(path).path).names
    ]
    assert values(spark.read.parquet(*log_files), "tier segment") == [
        (0, 17),
        (0, 18),
        (1, 2),
        (2, 0),
    ]
    extended.save(str(tmp_path / "second"))
    assert_manifest_verifies(
        Manifest.load(spark, str(tmp_path / "second")),
        table(spark, rows, DOCUMENT_SCHEMA),
        rows,
    )


INITIAL_ROWS = corpus({None: 4, "de": 9, "en": 30, "fr": 20})
LATE_ROWS = [
    (40, None, "en", None, None),
    (None, "web", None, 0, ""),
    (7, "web", "aa", 1, "x"),
    INITIAL_ROWS[-1],
    INITIAL_ROWS[-1],
]


@pytest.mark.parametrize(
    "earlier, added",
    [
        (
            INITIAL_ROWS,
            LATE_ROWS + [(900 + key, "web", "de", 1, "y") for key in range(80)],
        ),
        (INITIAL_ROWS[:5], []),
        ([], LATE_ROWS),
    ],
    ids=[
        "earlier ids, repeats, a new part and a new tier",
        "nothing added",
        "nothing before",
    ],
)
def test_extended_manifest_matches_reference_over_all_rows(spark, earlier, added):
    manifest = build_manifest(
        table(spark, earlier, DOCUMENT_SCHEMA), shape=TreeShape(3, 2)
    )
    extended = extend_manifest(
        manifest,
        table(spark, added, DOCUMENT_SCHEMA).selectExpr(
            "*", "1 leaf", "2 part", "3 serial"
        ),
    )
    assert_manifest_verifies(
        extended, table(spark, earlier + added, DOCUMENT_SCHEMA), earlier + added
    )


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(key, "web", "en" if key % 3 else None, 4, "Text") for key in range(30)]
    build_manifest(table(spark, rows, DOCUMENT_SCHEMA)).save(str(tmp_path / "manifest"))
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    # Synthetic corruption: a case change, a character moved between columns, an empty lang instead of null, and a new row.
    corrupted_rows = [
        (1, "web", "en", 4, "text"),
        (2, "we", "ben", 4, "Text"),
        (3, "web", "", 4, "Text"),
        (99, *rows[0][1:]),
    ]
    corrupted_df = table(spark, corrupted_rows + rows[4:], DOCUMENT_SCHEMA)
    failures = collect_by_key(
        audit_dataset(manifest, corrupted_df).filter("NOT verified"),
        "doc_id",
        "folded_root",
    )
    assert failures.keys() == {0, 1, 2, 3} and [
        key for key, root in failures.items() if root is None
    ] == [0]
    assert values(find_unlisted_rows(manifest, corrupted_df), "doc_id") == [
        (1,),
        (2,),
        (3,),
        (99,),
    ]

    proof_df = add_proofs(manifest, manifest.entries.filter("doc_id = 7")).withColumn(
        "folded", compute_root_from_proof("leaf", "proof")
    )
    assert values(proof_df, "folded") == [(reference_manifest(rows)[0][2],)]


def test_multi_tier_audit_joins_dataset_once_without_shuffling_manifest_leaves(spark):
    docs = table(spark, corpus({"en": 150}), DOCUMENT_SCHEMA)
    manifest = build_manifest(docs, shape=TreeShape(8, 1))
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_THRESHOLD_KEY: "2000"},
    ):
        nodes = executed_plan_nodes(audit_dataset(manifest, docs))
    joins = [
        node.simpleString(100) for node in nodes if node.nodeName() == "SortMergeJoin"
    ]
    shuffled_columns = [
        node.schema().fieldNames() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert (
        manifest.forest.n_tiers == 3 and sum("found_id" in join for join in joins) == 1
    )
    assert not any("leaf" in columns for columns in shuffled_columns)


def test_audit_of_duplicate_ids_prefers_unchanged_row_then_smallest_leaf_hash(spark):
    manifest_rows = [
        (key, "web", "en", 1, text)
        for key, text in zip([None, None, 1, 1, 2, 3, 4, 5], "abccdefg")
    ]
    # Synthetic corruption: different texts added alongside or replacing the originals, and a missing row.
    corrupted_rows = [
        (key, "web", "en", 1, text)
        for key, text in zip([None, None, 1, 2, 2, 2, 3, 3, 4], "axcddxxyx")
    ]
    audit_df = audit_dataset(
        build_manifest(table(spark, manifest_rows, DOCUMENT_SCHEMA)),
        table(spark, corrupted_rows, DOCUMENT_SCHEMA),
    )
    min_leaf_by_id = {
        key: min(
            (leaf_of(row) for row in corrupted_rows if row[0] == key), default=None
        )
        for key, *_ in manifest_rows
    }
    expected = [
        (
            leaf_of(row),
            leaf_of(row) if row in corrupted_rows else min_leaf_by_id[row[0]],
            row in corrupted_rows,
        )
        for row in manifest_rows
    ]
    assert values(audit_df, "leaf found_leaf verified") == sorted(expected)
    assert (
        audit_df.columns
        == "tree doc_id leaf index found_leaf subroot root proof folded_root verified".split()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None, None, None, None)],
        [(key, None, "en", len(text or ""), text) for key, text in EDGE_CASE_ROWS],
    ],
    ids=["no rows", "a lone leaf", "odd rows"],
)
def test_manifest_has_one_leaf_per_row(spark, rows):
    assert_matches_reference_manifest(
        with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).selectExpr(
            "*", "1 leaf", "2 part"
        ),
        rows,
    )


def test_sample_data_manifest_matches_reference(spark, sample_data):
    columns = [column.split()[0] for column in DOCUMENT_SCHEMA.split(", ")]
    rows = [
        tuple(row[name] for name in columns)
        for row in read_sample_rows(sample_data / "sf0.01", "documents")
    ]
    assert_matches_reference_manifest(
        spark.read.parquet(str(sample_data / "sf0.01/documents.parquet")), rows
    )
