import re
import string
from collections import Counter
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.crosscheck import build_query
from tallymill.llm.collocations import (
    MiningConfig,
    find_collocations,
    score_phrases,
    strongest,
)
from tallymill.llm.double_array import NONE, ROOT, build_trie
from tallymill.llm.phrase_candidates import FrequentBucketFilter, find_candidate_phrases
from tallymill.llm.queries import top_collocations
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_by_key,
    session_settings,
    total_shuffle_bytes,
    values,
)

TEXT_SCHEMA = "lang string, text string"
COUNT_SCHEMA = "lang string, phrase string, count long"
COLUMNS = "lang phrase count left_count right_count score n_words"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_phrases(rows, max_words: int) -> Counter:
    """Count n-grams per language. The empty phrase is counted once per word, giving the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:stop]] += 1
    return counts


def reference_collocations(rows, config: MiningConfig) -> list[tuple]:
    counts = count_phrases(rows, config.max_words)
    frequent = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    fragments = {
        (lang, subphrase)
        for (lang, words), count in frequent.items()
        for subphrase in (
            words[start:stop] for stop in range(len(words) + 1) for start in range(stop)
        )
        if subphrase != words
        and 100 * count >= config.fragment_percent * counts[lang, subphrase]
    }
    collocations = []
    for lang, words in frequent.keys() - fragments:
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, split = min(
            (2_000_000 * counts[lang, words] // sum(pair), split)
            for split, pair in enumerate(split_counts)
        )
        collocations.append(
            (
                lang,
                " ".join(words),
                counts[lang, words],
                *split_counts[split],
                score,
                counts[lang, ()],
            )
        )
    return sorted(collocations)


def random_text_rows(seed: int, n_rows: int) -> list[tuple]:
    rng = Random(seed)
    words = [
        "a",
        "A",
        "b",
        "New York",
        "new york city hall",
        "É",
        "é",
        "確認",
        "x\xa0y",
        "\0",
        "it's",
    ]
    separators = [" "] * 12 + [
        "  ",
        "\t",
        ". ",
        ",",
        "!?",
        "\n",
        "\v",
        "\f",
        "\r\n",
        " ; ",
        ":",
    ]
    return [
        (
            rng.choice(["en", "en", "de", "", "und", None]),
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(40))
            ).strip(),
        )
        for _ in range(n_rows)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 1, 2, 15, 16, 255, 70_000]), min_size=1, max_size=4
        ).map(tuple)
    )
)
def test_trie_accepts_only_inserted_keys(lookup_keys):
    def to_padded_matrix(keys) -> np.ndarray:
        return np.array(
            [key + (NONE,) * (4 - len(key)) for key in keys], np.int32
        ).reshape(-1, 4)

    keys = sorted({*lookup_keys[::2], (70_000,)})
    trie = build_trie(to_padded_matrix(keys))
    states = np.full(len(lookup_keys), ROOT)
    for length, symbols in enumerate(to_padded_matrix(lookup_keys).T, 1):
        states = trie.advance(states, symbols)
        expected = [
            (
                keys.index(key[:length])
                if len(key) >= length and key[:length] in keys
                else NONE
            )
            for key in lookup_keys
        ]
        assert trie.accepts[states].tolist() == expected


def test_handles_overlaps_fragments_and_phrase_boundaries(spark):
    rows = [
        ("en", "New York City. new  york\tcity; new, york"),
        ("en", "ha ha ha"),
        ("de", "new york"),
    ]
    result_df = find_collocations(
        table(spark, rows, TEXT_SCHEMA), MiningConfig(min_count=2)
    )
    assert values(result_df, COLUMNS) == [
        ("en", "ha ha", 2, 3, 3, 666_666, 11),
        ("en", "new york city", 2, 3, 2, 800_000, 11),
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(min_count=3),
        MiningConfig(
            min_count=5,
            max_words=5,
            fragment_percent=60,
            trie_phrases=500,
            sieve_bytes=8,
        ),
    ],
    ids=["one trie", "several tries and a crowded sieve"],
)
def test_collocations_match_brute_force(spark, mining):
    rows = random_text_rows(1, 800)
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = values(
            find_collocations(table(spark, rows, TEXT_SCHEMA), mining), COLUMNS
        )
    assert actual == reference_collocations(rows, mining) and len(actual) > 500


def test_counts_exceeding_counter_bit_width_are_exact(spark):
    rows = [("en", "to be " * 2500), ("en", "or not " * 1500)]
    config = MiningConfig(min_count=2000)
    assert (
        values(find_collocations(table(spark, rows, TEXT_SCHEMA), config), COLUMNS)
        == reference_collocations(rows, config)
        != []
    )


def test_candidates_include_all_frequent_phrases_with_few_false_positives(spark):
    rng = Random(2)
    repeated_phrases = [random_text(rng, 5) for _ in range(20)]
    rows = [
        ("en", f"{random_text(rng, 60)} {rng.choice(repeated_phrases)}")
        for _ in range(500)
    ]
    counts = count_phrases(rows, 4)
    frequent = {
        (lang, " ".join(words))
        for (lang, words), count in counts.items()
        if words and count >= 20
    }
    candidates_df, _ = find_candidate_phrases(
        table(spark, rows, TEXT_SCHEMA),
        FrequentBucketFilter.empty(counts["en", ()], 2**20),
        20,
        4,
    )
    actual = set(values(candidates_df, "lang phrase"))
    assert frequent <= actual and len(actual) < 1.1 * len(frequent) < len(counts) / 100


def test_shuffle_bytes_per_task_are_bounded_by_candidate_text_size(spark):
    n_tasks, text = 4, random_text(Random(3), 3000)
    texts_df = spark.range(n_tasks, numPartitions=n_tasks).select(
        F.lit("en").alias("lang"), F.lit(text).alias("text")
    )
    candidates_df, _ = find_candidate_phrases(
        texts_df, FrequentBucketFilter.empty(n_tasks * 3000, 2**20), n_tasks, 2
    )
    candidate_bytes = sum(
        len(f"{phrase}\n".encode()) for (phrase,) in values(candidates_df, "phrase")
    )
    assert (
        0
        < total_shuffle_bytes(candidates_df.select("phrase"))
        < 1.1 * n_tasks * candidate_bytes
    )


def test_candidates_preserve_language_and_non_delimiter_characters(spark):
    # The unusual language codes and words are synthetic test data.
    text = "\0 x\x85y \u2028 😀. \\n \ufeff"
    rows = [(lang, text) for lang in ("", "a\nb", "a b")] * 2 + [
        ("en", text),
        ("en", ""),
    ]
    candidates_df, _ = find_candidate_phrases(
        table(spark, rows, TEXT_SCHEMA), FrequentBucketFilter.empty(50, 8), 2, 4
    )
    counts = count_phrases(rows, 4)
    frequent = [
        (lang, " ".join(words))
        for (lang, words), count in counts.items()
        if words and count >= 2
    ]
    assert values(candidates_df, "lang phrase") == sorted(frequent)


def test_scoring_avoids_int64_overflow_and_breaks_ties_by_first_split(spark):
    large_count = 2**62
    counts = {
        "a": large_count + 1,
        "b": large_count + 9,
        "c": large_count + 2,
        "a b": large_count,
        "b c": large_count,
        "a b c": large_count * 4 // 5,
    }
    scored_df = score_phrases(
        table(spark, [("en", *row) for row in counts.items()], COUNT_SCHEMA), 80
    )
    assert collect_by_key(scored_df, "phrase", "left_count right_count score") == {
        "a b": (large_count + 1, large_count + 9, 999_999),
        "b c": (large_count + 9, large_count + 2, 999_999),
        "a b c": (large_count + 1, large_count, 799_999),
    }


def test_ranking_breaks_ties_by_count_then_byte_order(spark):
    rows = [
        ("en", "😀 b", 5, 7),
        ("en", "￮ b", 5, 7),
        ("en", "z z", 6, 7),
        ("en", "y y", 1, 8),
        ("de", "a b", 1, 1),
    ]
    assert values(
        strongest(table(spark, rows, f"{COUNT_SCHEMA}, score long"), 3),
        "lang rank phrase",
    ) == [
        ("de", 1, "a b"),
        ("en", 1, "y y"),
        ("en", 2, "z z"),
        ("en", 3, "￮ b"),
    ]


def test_counts_include_all_edge_case_rows(spark):
    rows = [(None, text) for _, text in EDGE_CASE_ROWS] + [
        ("en", f"{'y' * 200_000} end")
    ] * 2
    result_df = find_collocations(
        with_conflicting_columns(table(spark, rows, TEXT_SCHEMA)),
        MiningConfig(min_count=2),
    )
    assert values(result_df, COLUMNS) == reference_collocations(
        rows, MiningConfig(min_count=2)
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " .")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        values(
            strongest(find_collocations(table(spark, rows, TEXT_SCHEMA)), 5), COLUMNS
        )
        == []
    )


def test_sample_data_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(sample_data / "sf0.01/documents.parquet")
        ).create_view("documents")
        expected = connection.sql(build_query("top_collocations")).to_arrow_table()
    assert expected.num_rows > 50
    assert_same_rows(
        top_collocations(spark, str(sample_data / "sf0.01")).toArrow(), expected
    )
