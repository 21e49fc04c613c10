"""Corpus preprocessing: filter out toxic text, boilerplate, near-duplicates and benchmark contamination, then tokenize.

Each stage takes a session, the previous stage's output, and the data directory, which also contains ``labels`` and
``benchmark``. All stages except the last preserve the input columns.

Null and empty texts pass every filter and produce no tokens, and no stage truncates long texts. Filters treat rows
that share a ``doc_id`` as one document and keep or drop them together. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.decontamination import find_benchmark_matches
from tallymill.llm.frames import prepare_lookup_table, select_texts, exclude_documents
from tallymill.llm.line_templates import drop_recurring_lines
from tallymill.llm.minhash import group_near_duplicates
from tallymill.llm.queries import (
    TOXICITY_THRESHOLD,
    encode_with_digests,
    read_corpus_table,
    toxicity_model,
)
from tallymill.llm.toxicity import score_toxicity
from tallymill.runtime.scratch import scratch_scope
from tallymill.sinks.outputs import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours."""
    scores = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return exclude_documents(docs, scores.filter(F.col("score") >= TOXICITY_THRESHOLD))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left blank as a result, and update ``n_chars`` to match the new text.

    Each line is retained in the first document that contains it. Otherwise a heavily duplicated text would be removed
    entirely before near-duplicate removal could keep one copy.
    """
    cleaned = drop_recurring_lines(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    is_unchanged = F.col("n_dropped_lines") == 0
    columns = {name: F.col("given")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.select([column.alias(name) for name, column in columns.items()])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each group.

    Line deduplication removes long lines from a duplicate but not from the original, so the two are no longer
    similar. A modified document is therefore compared using both its current text and its text in ``documents``.
    """
    texts = select_texts(docs)
    text_hashes = prepare_lookup_table(
        texts.selectExpr(
            "doc_id AS present_id", "xxhash64(text) AS present_text"
        ).distinct()
    )
    has_changed = F.expr("doc_id = present_id AND xxhash64(text) != present_text")
    originals = select_texts(read_corpus_table(spark, sf_dir, "documents")).join(
        text_hashes, has_changed, "left_semi"
    )
    return exclude_documents(
        docs, group_near_duplicates(texts.union(originals)).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and a digest of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, publishing each result as Parquet and reading it back.

    If ``output`` already contains results for some stages, the run resumes after them. Each stage's intermediate
    tables are deleted as soon as it finishes.
    """
    store = OutputFolder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    if store.current().notes.get("corpus", sf_dir) != sf_dir:
        raise ValueError(f"{output} holds the results for another corpus")
    for name, stage in STAGES:
        if name not in store.current().datasets:
            with scratch_scope(), store.publish(corpus=sf_dir) as snapshot:
                snapshot.write(**{name: stage(spark, docs, sf_dir)})
        docs = store.read(name)
    return docs
