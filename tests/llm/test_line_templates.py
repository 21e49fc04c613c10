"""Tests for template-based line deduplication. The page footers and log lines defined here are synthetic."""

import math
import re
from collections import Counter, defaultdict
from random import Random

from tallymill.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tallymill.llm.queries import lines_deduplicated
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    read_sample_texts,
    table,
)
from tests.support import (
    NO_BROADCAST_CONF,
    collect_by_key,
    records,
    session_settings,
    values,
)

NAMES = "Ann Ben Cy Di Ed Flo".split()
BODIES = [f"{random_text(Random(n), 12)}\n\n{n} {n * n}" for n in range(len(NAMES))]
PAGES = [
    f"Accept  all cookies\r\n{body}\nPosted by our editor {name} in the news section\n12:0{n} page loaded in {n}ms"
    for n, (name, body) in enumerate(zip(NAMES, BODIES))
]


def reference_remove_templates(texts: dict, config: TemplateConfig) -> dict:
    def tokenize(line: str) -> tuple:
        raw_tokens = re.findall(r"[^ \t\r]+", line)
        digit_flags = [bool(re.search("[0-9]", token)) for token in raw_tokens]
        return tuple(
            "<*>" if has_digit and not all(digit_flags) else token
            for token, has_digit in zip(raw_tokens, digit_flags)
        )

    def get_node_keys(tokens: tuple) -> list:
        return [
            (len(tokens), tokens[: config.leading_tokens], *field)
            for field in enumerate(tokens)
        ]

    lines_by_doc = {
        doc_id: [(line, tokenize(line)) for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    support = Counter(
        node
        for doc_lines in lines_by_doc.values()
        for _, tokens in doc_lines
        for node in get_node_keys(tokens)
    )

    def extract_template(tokens: tuple) -> tuple:
        counts = [support[node] for node in get_node_keys(tokens)]
        top_k = max(
            math.ceil(len(tokens) * config.similarity), config.leading_tokens + 1
        )
        baseline_support = min(sorted(counts)[-top_k:], default=0)
        return tuple(
            token if 2 * count > baseline_support else "<*>"
            for token, count in zip(tokens, counts)
        )

    def get_dedup_keys(line: str, tokens: tuple) -> list:
        """Return the line's deduplication keys as (pattern, minimum document count) pairs."""
        passage = (
            tuple(line.split()) if 2 * tokens.count("<*>") > len(tokens) else tokens
        )
        return [(extract_template(tokens), config.min_documents)] * bool(tokens) + [
            (passage, 2)
        ] * (len(tokens) > 50)

    doc_ids_by_key = defaultdict(set)
    for doc_id, doc_lines in lines_by_doc.items():
        for line, tokens in doc_lines:
            for key in get_dedup_keys(line, tokens):
                doc_ids_by_key[key].add(doc_id)

    def is_dropped(doc_id: int, key: tuple) -> bool:
        return len(doc_ids_by_key[key]) >= key[1] and doc_id != min(doc_ids_by_key[key])

    return {
        doc_id: "\n".join(
            line
            for line, tokens in doc_lines
            if not any(is_dropped(doc_id, key) for key in get_dedup_keys(line, tokens))
        )
        for doc_id, doc_lines in lines_by_doc.items()
    }


def test_masks_variable_fields_and_drops_matching_lines(spark):
    pages_df = documents(spark, PAGES)
    assert collect_by_key(
        find_recurring_templates(pages_df), "template", "n_documents"
    ) == {
        "Accept all cookies": 6,
        "Posted by our editor <*> in the news section": 6,
        "<*> page loaded in <*>": 6,
    }
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = collect_by_key(
            drop_recurring_lines(pages_df, keep_first=False),
            "doc_id",
            "text n_lines n_dropped_lines",
        )
    assert actual == {doc_id: (body, 6, 3) for doc_id, body in enumerate(BODIES)}


def test_long_line_in_two_or_more_documents_is_kept_only_in_first(spark):
    copy_counts = {random_text(Random(n), 51): n for n in range(1, 7)}
    short_line = random_text(Random(7), 50)
    texts = [
        line for line, n in (copy_counts | {short_line: 4}).items() for _ in range(n)
    ]
    docs_df = documents(spark, texts)
    assert collect_by_key(
        find_recurring_templates(docs_df), "template", "n_documents"
    ) == {t: n for t, n in copy_counts.items() if n > 1}
    assert collect_by_key(drop_recurring_lines(docs_df), "doc_id", "text") == {
        doc_id: text if text == short_line or doc_id == texts.index(text) else ""
        for doc_id, text in enumerate(texts)
    }


def test_long_line_dedup_ignores_numeric_fields_unless_line_is_mostly_numeric(spark):
    passage = random_text(Random(1), 60)
    repeated_line = random_text(Random(2), 60)
    numeric_line, other_numeric_line = (
        " ".join(["Total", *map(str, range(start, start + 60))]) for start in (0, 100)
    )
    retained_texts = [
        f"{passage} 2001",
        numeric_line,
        other_numeric_line,
        f"{repeated_line}\n{repeated_line}",
    ]
    cleaned_df = drop_recurring_lines(
        documents(spark, [*retained_texts, f"{passage} 2002", numeric_line])
    )
    assert collect_by_key(cleaned_df, "doc_id", "text") == dict(
        enumerate([*retained_texts, "", ""])
    )


def test_keeps_long_lines_with_shared_prefix_and_first_copy_of_duplicate_document(
    spark,
):
    prefix = random_text(Random(1), 60)
    poem = "roses are red\nviolets are blue"
    retained_texts = [f"{prefix} {random_text(Random(n), 40)}" for n in (2, 3)] + [poem]
    cleaned_df = drop_recurring_lines(documents(spark, retained_texts + [poem] * 4))
    assert collect_by_key(cleaned_df, "doc_id", "text") == dict(
        enumerate(retained_texts + [""] * 4)
    )


def test_sample_data_matches_reference_implementation(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    texts = read_sample_texts(data_dir)
    actual = collect_by_key(lines_deduplicated(spark, str(data_dir)), "doc_id", "text")
    assert actual == reference_remove_templates(texts, TemplateConfig()) != texts


def test_threshold_counts_distinct_documents_and_first_document_keeps_its_lines(spark):
    rows = [
        (1, "chorus\nchorus\nmenu"),
        (1, "menu\nchorus"),
        (2, "menu"),
        (None, "chorus\nmenu"),
    ]
    cleaned_df = drop_recurring_lines(
        table(spark, rows), TemplateConfig(min_documents=2)
    )
    assert values(cleaned_df, "doc_id text") == [(None, "chorus"), *rows[:2], (2, "")]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = edge_case_documents(spark)
    cleaned_df = drop_recurring_lines(docs_df, TemplateConfig(min_documents=2))
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped_lines"]
    rows = records(cleaned_df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert {(row["lines"], row["n_lines"]) for row in rows if not row["text"]} == {
        ("extra", 0)
    }
    assert drop_recurring_lines(documents(spark, [])).isEmpty()
