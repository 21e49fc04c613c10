"""Queries that run the operators on a data directory, with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm import bpe
from tallymill.llm.collocations import find_collocations, strongest
from tallymill.llm.decontamination import detect_contamination
from tallymill.llm.embedding_dedup import group_similar_embeddings
from tallymill.llm.licenses import find_notices, format_labels
from tallymill.llm.line_templates import drop_recurring_lines
from tallymill.llm.minhash import MinHashConfig, group_near_duplicates
from tallymill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallymill.llm.url_filter import (
    Rule,
    find_domains_by_keyword,
    classify_urls,
    find_thin_pages,
)

TOXICITY_THRESHOLD = 0.7
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Base names of the three most common licenses. Exact matches of these are reported separately.
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Keywords found in the domain names of gambling, adult and drug-selling sites.
BLOCKED_DOMAIN_KEYWORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
)
MIN_PAGE_CHARS = 500

_LANGUAGE_MODEL_FOLDS = 5
_TOXICITY_FOLDS = 3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds``. A null ``doc_id`` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return detect_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions with their spans, plus its exact matches of ``BASE_LICENSE_PHRASES``."""
    notices = find_notices(read_corpus_table(spark, data_dir, "documents"))
    exact_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0)
        & match["phrase"].isin(*BASE_LICENSE_PHRASES),
    )
    return notices.withColumn("base", exact_matches).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base="bigint(size(base))",
            first_word="array_min(base.first_word)",
            last_word="array_max(base.first_word)",
            base_labels=format_labels(F.col("base")),
            labels=format_labels(F.col("matches")),
            score="coalesce(array_max(matches.similarity), 0D)",
        ),
        "matches",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(shingle_words)
    )


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines whose templates recur across documents from each document's text."""
    return drop_recurring_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def build_corpus_blocklist(pages: DataFrame) -> DataFrame:
    """Build a blocklist of domains with a blocked keyword in their name and URLs of pages with very little text."""
    return find_domains_by_keyword(pages, BLOCKED_DOMAIN_KEYWORDS).union(
        find_thin_pages(pages, MIN_PAGE_CHARS)
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    blocklist_path: str | None = None,
    rules: Sequence[Rule] = URL_RULES,
) -> DataFrame:
    """Classify each page as allowed or blocked, applying ``rules`` first and then the blocklist.

    ``blocklist_path`` is a text file with one blocked domain or page per line. If it is omitted, the blocklist comes
    from ``build_corpus_blocklist``.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    if blocklist_path:
        return classify_urls(pages, spark.read.text(blocklist_path).toDF("key"), rules)
    return classify_urls(pages, build_corpus_blocklist(pages), rules)


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``token_ids``, the token count, and SHA-256 digests of the space-joined ids and of the decoded bytes."""
    encoded = bpe.encode(
        docs,
        bpe.BytePairCodec(bpe.read_ranks(BYTE_RANKS_FILE, tokenizer_dir)),
        decode_again=True,
    )
    digests = alias_columns(
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return encoded.select("doc_id", *digests, "token_ids")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests for comparing encodings and verifying the round trip."""
    return encode_with_digests(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one third for testing."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(_TOXICITY_FOLDS)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the cue words and labelled examples that support it."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        held_out(_TOXICITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "vote_share",
        "cue_words",
        "neighbours",
    )


def top_collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return the highest-scoring collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its weakest split, and
    ``n`` is the language's total word count.
    """
    ranked = strongest(
        find_collocations(read_corpus_table(spark, data_dir, "documents")), per_language
    )
    counts = alias_columns(a="count", l="left_count", r="right_count", n="n_words")
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", *counts, "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is the one to keep."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
