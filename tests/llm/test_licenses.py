"""Tests for license notice detection. The misspelled notices defined here are synthetic."""

import re
from random import Random

from tallymill.llm.licenses import Notice, NoticeFinder, find_notices
from tallymill.llm.queries import license_notices
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    read_sample_texts,
    save,
)
from tests.support import collect_by_key, pick, records

BASE_LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def reference_notice_matches(text: str, notice: Notice) -> list[tuple[int, int]]:
    words = words_of(text)
    spans = [
        (start, stop)
        for start in range(len(words))
        for stop in range(start + 1, min(start + 8, len(words)) + 1)
    ]
    matched_positions, matches = set(), []
    for edits, start, stop in sorted(
        (edit_distance(" ".join(words[a:b]), notice.phrase), a, b) for a, b in spans
    ):
        if edits <= notice.max_edits and matched_positions.isdisjoint(
            range(start, stop)
        ):
            matched_positions.update(range(start, stop))
            matches.append((start, edits))
    return sorted(matches)


def test_seeded_search_finds_all_matches_with_minimal_edit_distance():
    rng, n_matches = Random(1), 0
    for notice in (
        Notice("a", "mit license", 1),
        Notice("b", "general public license", 3),
        Notice("c", "aa ab aa", 2),
    ):
        finder = NoticeFinder([notice])
        for _ in range(250):
            chars = list(
                rng.choice(["", "a ", "under the "])
                + " ".join([notice.phrase] * rng.randint(1, 2))
            )
            for _ in range(rng.randrange(2 * notice.max_edits + 2)):
                position = rng.randrange(len(chars) + 1)
                chars[position : position + rng.randrange(2)] = rng.choice(
                    ["", "a", "e", " ", "é"]
                )
            text = "".join(chars)
            actual = [pick(match, "first_word edits") for match in finder.scan(text)[1]]
            assert actual == reference_notice_matches(text, notice), text
            n_matches += len(actual)
    assert n_matches > 500


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Under the Apache\n * Licence, or the GNU Genral Pubilc License. We submit licenses."
    (row,) = records(find_notices(documents(spark, [text])))
    assert [
        (match["label"], match["edits"], text[match["start"] : match["end"]])
        for match in row["matches"]
    ] == [
        ("apache", 1, "Apache\n * Licence"),
        ("gpl", 3, "Genral Pubilc License"),
    ]


def test_exact_mentions_match_reference_counts(spark, sample_data, tmp_path):
    texts = read_sample_texts(sample_data / "sf0.01")
    texts |= {
        -1: None,
        -2: "MIT_License mit license; Apache-License",
        -3: "MIT Licence",
        -4: "mit license\xa0x",
    }
    result_df = license_notices(
        spark, save(tmp_path, "documents", texts.items(), DOCUMENT_SCHEMA)
    )
    expected = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        mentions = {
            n: label
            for n in range(len(words))
            for p, label in BASE_LICENSE_PHRASES.items()
            if tuple(words[n : n + len(p)]) == p
        }
        position_range = min(mentions, default=None), max(mentions, default=None)
        expected[doc_id] = (
            len(words),
            len(mentions),
            *position_range,
            ",".join(sorted(set(mentions.values()))),
        )
    assert (
        collect_by_key(
            result_df, "doc_id", "n_words n_base first_word last_word base_labels"
        )
        == expected
    )
    assert collect_by_key(
        result_df.filter("doc_id BETWEEN -3 AND -1"), "doc_id", "labels score"
    ) == {
        -1: ("", 0),
        -2: ("apache,mit", 1),
        -3: ("mit", 1 - 1 / 11),
    }


def test_returns_one_result_per_edge_case_row(spark):
    actual = [
        tuple(row.values()) for row in records(find_notices(edge_case_documents(spark)))
    ]
    assert actual == [
        (doc_id, len(words_of(text)), []) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert find_notices(documents(spark, [])).isEmpty()
