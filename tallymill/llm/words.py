"""Vectorized tokenization of text batches into 64-bit word hashes, without creating a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallymill.llm.batches import lengths_to_offsets, ranges

_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive hashes."""
    windows = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        windows += hashes[offset : offset + len(windows)]
        windows *= _WINDOW_MULTIPLIER
    return windows


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, as flat arrays. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    code_points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def spelling(self, word_index: int) -> str:
        return (
            self.code_points[self.starts[word_index] : self.ends[word_index]]
            .tobytes()
            .decode("utf-32-le")
        )


def _to_code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)


def _tokenize(
    texts: Sequence[str],
    code_points: np.ndarray,
    folded: np.ndarray,
    in_word: np.ndarray,
    singletons: Sequence[int] = (),
) -> TokenizedTexts:
    """Split into runs of ``in_word`` characters. Each position in ``singletons`` becomes a single-character word."""
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    if len(singletons):
        splits = np.union1d(singletons, np.add(singletons, 1))
        boundaries = np.sort(
            np.concatenate(
                [boundaries, splits[in_word[splits - 1] & in_word[splits]].repeat(2)]
            )
        )
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts
    # Multilinear hash: multiply each character by a pseudorandom coefficient for its position in the word.
    coefficients = mix64(
        np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64) * _WINDOW_MULTIPLIER
    )
    products = coefficients[ranges(0, lengths)] * (folded[in_word] + 1)
    hashes = mix64(np.add.reduceat(products, lengths_to_offsets(lengths)[:-1]))
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(hashes, offsets, code_points, starts, ends)


def split_on_whitespace(texts: Sequence[str]) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. Only ASCII letters are lowercased."""
    codes = _to_code_points(texts)
    folded = codes + ((codes >= ord("A")) & (codes <= ord("Z"))) * np.uint32(
        ord("a") - ord("A")
    )
    return _tokenize(
        texts,
        codes,
        folded,
        (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r"))),
    )


class AlphanumericTokenizer:
    """Case-insensitive tokenizer for runs of letters and digits in any script. ``1,200.50`` is a single word.

    Each character of a script written without spaces is a separate word, as is any of ``operators`` between numbers.
    """

    def __init__(self, operators: str = ""):
        self.operators = list(map(ord, operators))

    @cached_property
    def _folding(self) -> np.ndarray:
        """Lookup table from code point to lowercase form for letters and digits, and to 0 for all other characters."""
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        lookup = codes.copy()
        uppercase_codes = np.flatnonzero(np.strings.isupper(codes.view("U1")))
        lookup[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes
        ]
        return lookup * np.strings.isalnum(codes.view("U1"))

    def __call__(self, texts: Sequence[str]) -> TokenizedTexts:
        codes = _to_code_points(texts)
        folded = self._folding.take(codes)
        in_word = folded != 0
        is_digit = (codes >= ord("0")) & (codes <= ord("9"))
        between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
        separator_idx = between_digits[
            np.isin(codes[between_digits], [ord("."), ord(",")])
        ]
        in_word[separator_idx], folded[separator_idx] = True, codes[separator_idx]
        operator_idx = self._signs(codes, in_word, is_digit)
        in_word[operator_idx], folded[operator_idx] = True, codes[operator_idx]
        candidates = np.flatnonzero(folded >= _UNSPACED_BLOCKS[0][0])
        unspaced_idx = [
            candidates[(lo <= codes[candidates]) & (codes[candidates] <= hi)]
            for lo, hi in _UNSPACED_BLOCKS
        ]
        return _tokenize(
            texts, codes, folded, in_word, np.concatenate([operator_idx, *unspaced_idx])
        )

    def _signs(
        self, codes: np.ndarray, in_word: np.ndarray, is_digit: np.ndarray
    ) -> np.ndarray:
        """Return the indices of operators whose nearest words on both sides, within the same line, are numbers."""
        operator_idx = np.flatnonzero(np.isin(codes, self.operators, kind="sort"))
        if not len(operator_idx):
            return operator_idx
        word_or_newline_idx = np.flatnonzero(in_word | (codes == ord("\n")))
        next_pos = np.searchsorted(word_or_newline_idx, operator_idx)
        return operator_idx[
            is_digit[word_or_newline_idx[next_pos - 1]]
            & is_digit[word_or_newline_idx[next_pos]]
        ]
