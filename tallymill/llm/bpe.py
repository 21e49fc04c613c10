"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Every byte prefix therefore has exactly one valid last token: the one that ends there and is compatible with the last
token of the preceding prefix. Backtracking through a table of these tokens (the prefix table) gives the encoding of any
prefix. An entry depends only on earlier bytes of the same pre-tokenized piece, so text can be appended or edited
without recomputing the other entries.

Token ids match those from rank-based merging, as in ``tiktoken``. Special tokens are treated as ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Sequence
from functools import cache, cached_property, partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.batches import (
    Columns,
    to_list_array,
    map_chunks,
    map_partitions,
    lengths_to_offsets,
)
from tallymill.llm.frames import coalesce_empty, select_texts

# The pre-tokenization pattern that the 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One member of each character class in that pattern, stable across Unicode versions, and a character in none of them.
_CHAR_CLASS_REPRESENTATIVES = {r"\p{L}": "\u00aa", r"\p{N}": "\u00b2", r"\s": "\u2003"}
_UNCLASSIFIED_CHAR = "\uffff"

_MAX_CACHE_ENTRIES = 170_000
_NO_TOKEN = -1


def read_ranks(name: str, folder: str | None = None) -> list[bytes]:
    """Read a rank file and return its tokens, indexed by id.

    ``folder`` defaults to ``TOKENIZER_DIR`` and does not need to exist on executors.
    """
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    tokens = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if tokens.keys() != set(range(len(tokens))):
        raise ValueError(f"the ranks in {name} must run from 0 without gaps")
    return [tokens[rank] for rank in range(len(tokens))]


@cache
def _stand_ins() -> dict[int, str]:
    """Map each character that ``regex`` and ``tiktoken`` classify differently to a substitute in ``tiktoken``'s class.

    The two libraries use different Unicode versions. An encoding whose pattern is a single character class drops all
    other characters, so a round trip through it reveals the members of that class.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    substitutes = {}
    for pattern, representative in _CHAR_CLASS_REPRESENTATIVES.items():
        encoding = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(all_chars)))
        regex_chars = set(regex.findall(pattern, all_chars))
        substitutes = (
            dict.fromkeys(regex_chars - tiktoken_chars, _UNCLASSIFIED_CHAR)
            | substitutes
            | dict.fromkeys(tiktoken_chars - regex_chars, representative)
        )
    return str.maketrans(substitutes)


class _BoundedCache(dict):
    """A size-limited memoization cache. Evicts the newest entries when full, since frequent keys appear early."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            for _ in range(_MAX_CACHE_ENTRIES // 4):
                self.popitem()
        self[key] = value = self.function(key)
        return value


class BytePairCodec:
    """A BPE tokenizer, defined by a vocabulary in merge order and a pattern whose matches are encoded independently."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = list(tokens)
        self.pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()
        self._may_differ = re.compile(
            f"[{chr(min(self._stand_ins, default=sys.maxunicode))}-{chr(sys.maxunicode)}]"
        )
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(self.tokens):
            if len(token) > 1:
                self._halves[rank] = pair = self._last_merge(token, ranks)
                self._merges[pair] = rank

    def _last_merge(self, token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
        """Return the pair of lower-ranked tokens whose merge produces ``token``."""
        for split_at in range(1, len(token)):
            pair = ranks.get(token[:split_at]), ranks.get(token[split_at:])
            both_defined = (split_at == 1 or pair[0] in self._halves) and (
                split_at == len(token) - 1 or pair[1] in self._halves
            )
            if both_defined and self._stay_apart(pair):
                return pair
        raise ValueError(f"the token {token!r} is not the merge of two earlier tokens")

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether a token pair is the BPE encoding of its concatenated bytes.

        Undoes the merges of both tokens in reverse order. At each step, the two tokens at the boundary must not have a
        merge that takes priority over the one just undone. Among merges of equal rank, the leftmost takes priority.
        """
        (left, right), rank_limit = pair, len(self.tokens)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            left_parts = self._halves.get(left)
            right_parts = self._halves.get(right)
            if left_parts and (left > right or not right_parts):
                rank_limit, left = left, left_parts[1]
            elif right_parts:
                rank_limit, right = right + 1, right_parts[0]
            else:
                return True
        return False

    @cached_property
    def _suffixes(self) -> dict[bytes, int]:
        """Map every token suffix to its rank, or to ``_NO_TOKEN`` if it is not itself a token."""
        suffixes = {
            token[start:]: _NO_TOKEN
            for token in self.tokens
            for start in range(1, len(token))
        }
        suffixes.update((token, rank) for rank, token in enumerate(self.tokens))
        return suffixes

    @cached_property
    def _compatible(self) -> _BoundedCache:
        return _BoundedCache(self._stay_apart)

    @cached_property
    def _packed_ids(self) -> _BoundedCache:
        return _BoundedCache(
            lambda piece: array(
                "i", self.walk_back(self.extend(piece.encode(), []))
            ).tobytes()
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, classifying letters, numbers and whitespace the same way as ``tiktoken``."""
        if text.isascii() or not self._may_differ.search(text):
            return self.pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self.pattern.finditer(text.translate(self._stand_ins))
        ]

    def extend(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        """Complete the partial prefix table of a piece in place. Entry ``i`` covers the first ``i + 1`` bytes."""
        suffixes = self._suffixes
        compatible = self._compatible
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            start = end - 1
            while (
                (token := suffixes[piece[start:end]]) < 0
                or start
                and not compatible[last_tokens[start - 1], token]
            ):
                start -= 1
            last_tokens.append(token)
        return last_tokens

    def walk_back(self, last_tokens: Sequence[int]) -> list[int]:
        """Recover token ids by backtracking through the prefix table of one piece or of several consecutive pieces."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(token := last_tokens[end - 1])
            end -= len(self.tokens[token])
        return ids[::-1]

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        buffers = [
            b"".join(map(self._packed_ids.__getitem__, self.split(text)))
            for text in texts
        ]
        ids = np.frombuffer(b"".join(buffers), np.int32)
        return to_list_array(
            lengths_to_offsets([len(buffer) // ids.itemsize for buffer in buffers]), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            to_list_array(offsets, self._token_bytes.take(valid_ids)), b""
        )

    def splice(
        self, text: str, table: Sequence[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int], int]:
        """Apply an edit and return the new text, its prefix table and the number of entries that had to be computed.

        Each new piece reuses entries from the old piece starting at the same byte, for as long as both are unchanged.
        """
        edited_text = text[:start] + replacement + text[end:]
        old_ends = dict(
            pairwise(
                accumulate(
                    (len(piece.encode()) for piece in self.split(text)), initial=0
                )
            )
        )
        edit_start = len(text[:start].encode())
        edit_end = edit_start + len(replacement.encode())
        shift = edit_end - len(text[:end].encode())
        new_table, n_computed = [], 0
        for piece in map(str.encode, self.split(edited_text)):
            position = len(new_table)
            old_start, limit = (
                (position - shift, len(table))
                if position >= edit_end
                else (position, edit_start)
            )
            reused = list(
                table[
                    old_start : min(
                        old_ends.get(old_start, 0), limit, old_start + len(piece)
                    )
                ]
            )
            n_computed += len(piece) - len(reused)
            new_table += self.extend(piece, reused)
        return edited_text, new_table, n_computed


def encode(
    docs: DataFrame, codec: BytePairCodec, *, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``token_ids``. ``decode_again`` adds ``decoded`` for round-trip checks.

    Null text is treated as empty and yields no tokens. Very long texts and words are encoded in full, in linear time.
    Rows are encoded independently, so null and duplicate ids pass through. Empty input returns no rows.
    """

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = codec.encode(chunk["text"].to_pylist())
        return {"doc_id": chunk["doc_id"], "token_ids": ids} | (
            {"decoded": codec.decode(ids)} if decode_again else {}
        )

    return map_chunks(
        select_texts(docs),
        encode_chunk,
        "doc_id long, token_ids array<int>" + ", decoded binary" * decode_again,
    )


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``token_ids``: empty for a null list, null for an unknown id."""
    return map_partitions(
        encoded.selectExpr("CAST(doc_id AS long)", "CAST(token_ids AS array<int>)"),
        lambda batches: (
            {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["token_ids"])}
            for batch in batches
        ),
        "doc_id long, decoded binary",
    )


def build_prefix_tables(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode texts with prefix tables for later incremental edits. The output schema matches ``apply_edits``."""
    initial_edit_columns = alias_columns(
        replacement="text", text="''", last_tokens="NULL", start="0", end="0"
    )
    return apply_edits(docs.select("doc_id", *initial_edit_columns), codec)


def apply_edits(edits: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Replace the code points in [``start``, ``end``) with ``replacement`` in rows from ``build_prefix_tables``.

    Returns ``doc_id``, the new ``text``, its ``last_tokens`` (one per byte), its ``token_ids``, and ``n_computed``,
    the number of table entries that were not reused. A null ``start`` appends, a null ``end`` inserts, and a null
    replacement deletes. Out-of-range offsets are clamped to the text. Rows without a prefix table are fully recomputed.
    """
    start = F.expr("greatest(least(start, coalesce(length(text), 0)), 0)")
    normalized_edits = select_texts(
        edits,
        *alias_columns(
            last_tokens="CAST(last_tokens AS array<int>)",
            start=start,
            end=F.greatest("end", start),
        ),
        F.make_valid_utf8(coalesce_empty("replacement")).alias("replacement"),
    )
    schema = "doc_id long, text string, last_tokens array<int>, token_ids array<int>, n_computed long"
    return map_chunks(normalized_edits, partial(_splice_rows, codec), schema)


def _splice_rows(codec: BytePairCodec, chunk: pa.RecordBatch) -> Columns:
    texts, tables, n_computed = zip(
        *(
            codec.splice(
                row["text"],
                row["last_tokens"] or [],
                row["start"],
                row["end"],
                row["replacement"],
            )
            for row in chunk.to_pylist()
        )
    )
    ids = list(map(codec.walk_back, tables))
    return {
        "doc_id": chunk["doc_id"],
        "text": texts,
        "last_tokens": tables,
        "token_ids": ids,
        "n_computed": n_computed,
    }
