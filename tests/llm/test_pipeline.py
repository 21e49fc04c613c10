"""Corpus pipeline tests. The toxic terms, page footer and benchmark question are synthetic test data."""

from hashlib import sha256
from random import Random
from unittest.mock import Mock, patch

import pytest

import corpus_pipeline
from tallymill.llm.chat import prefix_examples
from tallymill.llm.fingerprints import compute_fingerprints, locate_edits
from tallymill.llm.line_templates import drop_recurring_lines
from tallymill.llm.queries import read_corpus_table
from tallymill.runtime.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, save, with_conflicting_columns
from tests.support import SimulatedJobFailure, collect_by_key, values

QUESTION_TEMPLATE = "{} buys {} pears at the market and gives {} of them to a friend, so how many pears are left in the basket?"
FOOTER = "Subscribe to our newsletter today"


def save_corpus(folder, rows, labels=(), benchmark_items=()) -> str:
    save(folder, "labels", labels, "doc_id long, toxic int")
    save(folder, "benchmark", enumerate(benchmark_items), "item_id long, text string")
    document_rows = [(key, text, "en", None, len(text or "")) for key, text in rows]
    return save(
        folder,
        "documents",
        document_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, tokenizers):
    rng = Random(1)
    clean = {
        key: f"{random_text(rng, 60)}\n{random_text(rng, 60)}"
        for key in range(100, 200)
    }
    toxic = {key: f"{random_text(rng, 40)} grobnik snarfle" for key in range(200, 230)}
    clean[104] = "\n".join(random_text(Random(n), 40) for n in range(2, 5))
    clean[105] = "\n".join(
        random_text(Random(n), 80 if n % 2 else 20) for n in range(5, 9)
    )
    with_footer = {key: f"{clean[key]}\n{FOOTER}" for key in range(110, 120)}
    duplicates = dict.fromkeys(range(300, 310), clean[100]) | {400: clean[101]}
    near_duplicates = {
        401: f"{clean[102]} indeed",
        402: clean[103].replace("\n", " indeed\n") + " indeed",
    }
    near_duplicates |= {403: clean[104], 404: f"{clean[104]} indeed", 405: clean[105]}
    contaminated = {
        500: f"{random_text(rng, 50)}. {QUESTION_TEMPLATE.format('Omar', 12, 'five')}"
    }
    texts = clean | toxic | with_footer | duplicates | near_duplicates | contaminated
    labels = [(key, int(key in toxic)) for key in range(100, 225)]
    data_dir = save_corpus(
        tmp_path,
        [*texts.items(), *EDGE_CASE_ROWS],
        labels,
        [QUESTION_TEMPLATE.format("Mia", 7, 2)],
    )

    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), expected_removed in zip(
        filters, (toxic, duplicates, near_duplicates, contaminated), strict=True
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert values(filtered_df, "doc_id") == [
            row for row in values(docs, "doc_id") if row[0] not in expected_removed
        ], name
        docs = filtered_df

    expected = clean | {110: with_footer[110]}
    regular_docs_filter = "doc_id BETWEEN 100 AND 999"
    assert collect_by_key(docs.filter(regular_docs_filter), "doc_id", "n_chars") == {
        key: len(text) for key, text in expected.items()
    }
    assert collect_by_key(
        encode(spark, docs, data_dir).filter(regular_docs_filter),
        "doc_id",
        "decoded_sha256",
    ) == {key: sha256(text.encode()).hexdigest() for key, text in expected.items()}


def test_empty_input_returns_no_rows_and_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, tokenizers
):
    data_dir = save_corpus(tmp_path, [])
    stages = corpus_pipeline.STAGES
    failing_stages = [
        (name, Mock(side_effect=SimulatedJobFailure)) for name, _ in stages
    ]
    with patch.object(
        corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:]
    ), pytest.raises(SimulatedJobFailure):
        corpus_pipeline.run(spark, data_dir, output)
    with patch.object(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:]):
        result = corpus_pipeline.run(spark, data_dir, output)
    assert result.isEmpty() and "token_ids" in result.columns


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        (
            "documents",
            lambda docs: locate_edits(
                compute_fingerprints(docs), compute_fingerprints(docs)
            ),
        ),
        ("documents", drop_recurring_lines),
        ("conversations", prefix_examples),
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_data, name, operator
):
    result = operator(read_corpus_table(spark, str(sample_data / "sf0.001"), name))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "InArrow", "ExistingRDD", "Cartesian", "NestedLoop")
    )
