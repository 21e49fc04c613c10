import sys
from hashlib import sha256
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import bpe
from tallymill.llm.queries import (
    BYTE_RANKS_FILE,
    MULTILINGUAL_RANKS_FILE,
    token_round_trip,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    read_sample_texts,
    table,
)
from tests.support import collect_by_key, pick, records

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'",
    "s",
    "ll",
    "a",
    "aaa",
    "the",
    "12",
    *"0=é確😀",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=25
).map("".join)


def reference_encoding(ranks_file: str) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(bpe.read_ranks(ranks_file))}
    return tiktoken.Encoding(
        ranks_file, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(tokenizers):
    return bpe.BytePairCodec(bpe.read_ranks(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def merge(tokenizers):
    return reference_encoding(BYTE_RANKS_FILE).encode_ordinary


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, MULTILINGUAL_RANKS_FILE])
def test_encode_matches_tiktoken_on_random_tokens_repeats_and_unicode(tokenizers, name):
    rng = Random(1)
    codec = bpe.BytePairCodec(bpe.read_ranks(name))
    reference = reference_encoding(name)
    words = [token.decode(errors="ignore").strip() for token in codec.tokens]
    texts = [
        "".join(rng.choices(words[: rng.choice([900, 50_000])], k=6))
        for _ in range(4000)
    ]
    texts += [
        fragment * n_repeats
        for fragment in [*TEXT_FRAGMENTS, "-", "ab", ".", "*"]
        for n_repeats in (*range(40), 129, 700)
    ]
    texts += [
        f"a{chr(code)}{chr(code)} {chr(code)}1"
        for code in (*range(0x800), *range(0x2000, 0x3100))
    ]
    assert codec.encode(texts).to_pylist() == reference.encode_ordinary_batch(texts)


def test_pretokenization_matches_tiktoken_for_every_code_point(codec, merge):
    """An apostrophe is grouped with the preceding character unless that is a letter, a number or whitespace."""
    (suffix_id,) = merge("'s")
    for range_start in set(range(0, sys.maxunicode + 1, 0x800)) - {0xD800}:
        text = "".join(
            f"{chr(code)}'s" for code in range(range_start, range_start + 0x800)
        )
        actual = b"".join(
            b"|" if piece == "'s" else piece.encode() for piece in codec.split(text)
        )
        assert actual == b"".join(
            b"|" if token == suffix_id else codec.tokens[token] for token in merge(text)
        )
    assert codec.encode(["\u0558's"]).to_pylist() == [merge("\u0558's")]


@settings(deadline=None, max_examples=300)
@given(
    before=TEXT_STRATEGY,
    removed=TEXT_STRATEGY,
    after=TEXT_STRATEGY,
    insert=TEXT_STRATEGY,
)
def test_incremental_prefix_table_update_matches_full_rebuild(
    codec, merge, before, removed, after, insert
):
    text, old_table, _ = codec.splice("", [], 0, 0, before + removed + after)
    edited, new_table, _ = codec.splice(
        text, old_table, len(before), len(before + removed), insert
    )
    assert edited == before + insert + after
    assert new_table == codec.splice("", [], 0, 0, edited)[1]
    assert codec.walk_back(new_table) == merge(edited)


def test_prefix_table_encodes_every_prefix(codec, merge):
    word = "antidisestablishmentarianism"
    last_tokens = codec.extend(word.encode(), [])
    assert all(
        codec.walk_back(last_tokens[:end]) == merge(word[:end])
        for end in range(len(word) + 1)
    )


def test_apply_edits_recomputes_only_nearby_bytes(spark, codec, merge):
    text = f"{random_text(Random(2), 500)} unbeliev"
    edits = [(0, None, None, "able"), (1, 1001, 1003, "xyz")]
    edits += [(2, -5, None, "A"), (3, 7, 10**9, None), (4, None, 0, "b")]
    prefix_tables = bpe.build_prefix_tables(
        documents(spark, [text] * 4 + [None]), codec
    )
    edited = bpe.apply_edits(
        prefix_tables.join(
            table(
                spark, edits, "doc_id long, start long, end long, replacement string"
            ),
            "doc_id",
        ),
        codec,
    )
    rows = records(edited.orderBy("doc_id"))
    expected = [
        f"{text}able",
        f"{text[:1001]}xyz{text[1003:]}",
        f"A{text}",
        text[:7],
        "b",
    ]
    assert [pick(row, "text token_ids") for row in rows] == [
        (text, merge(text)) for text in expected
    ]
    assert rows[0]["n_computed"] == 4 and max(row["n_computed"] for row in rows) < 20


def test_round_trip_digests_match_tiktoken_and_source_text_on_sample_data(
    spark, sample_data, merge
):
    expected = {}
    for doc_id, text in read_sample_texts(sample_data / "sf0.01").items():
        token_ids = merge(text)
        expected[doc_id] = len(token_ids), *(
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
    actual = token_round_trip(spark, str(sample_data / "sf0.01"))
    assert (
        collect_by_key(actual, "doc_id", "n_tokens ids_sha256 decoded_sha256")
        == expected
    )


def test_edge_case_rows_round_trip(spark, codec):
    decoded = records(bpe.decode(bpe.encode(edge_case_documents(spark), codec), codec))
    assert [tuple(row.values()) for row in decoded] == [
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert bpe.encode(documents(spark, []), codec).isEmpty()


def test_unknown_ids_decode_to_null(spark, codec):
    encoded = table(
        spark,
        enumerate([None, [64], [64, 50_256], [-1], [None]]),
        "doc_id long, token_ids array<int>",
    )
    assert [row["decoded"] for row in records(bpe.decode(encoded, codec))] == [
        b"",
        b"a",
        None,
        None,
        None,
    ]
