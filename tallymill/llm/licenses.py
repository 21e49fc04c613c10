"""Detect short license notices with fuzzy matching that tolerates typos and OCR errors.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match exactly. An Aho-Corasick
automaton finds all seeds in one pass, and the ``regex`` library's fuzzy matching verifies the few resulting candidates.
Texts are normalized to words separated by single spaces, with ASCII letters lowercased; a word is a run of ASCII
letters, digits and non-ASCII characters. Matches start and end at word boundaries.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import Columns, map_chunks
from tallymill.llm.frames import select_texts

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_MATCH_SCHEMA = "struct<label string, phrase string, edits int, similarity double, first_word long, start long, end long>"


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Common license phrases. Short phrases allow few edits to avoid false positives on ordinary words.
NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache", "apache license", 2),
    Notice("apache", "spdx license identifier apache", 2),
    Notice("gpl", "general public license", 3),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "lesser general public license", 3),
    Notice("agpl", "affero general public license", 3),
    Notice("mpl", "mozilla public license", 3),
    Notice("epl", "eclipse public license", 3),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc0", "cc0 1 0", 0),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "all rights reserved", 2),
)


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


class NoticeFinder:
    """Find license notices by exact seed lookup followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = [
            Notice(notice.label, _normalize_text(notice.phrase), notice.max_edits)
            for notice in notices
        ]
        if not self.notices or not all(
            0 <= notice.max_edits < len(notice.phrase) for notice in self.notices
        ):
            raise ValueError(
                "give at least one notice, each with fewer edits than its phrase has characters"
            )

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """An automaton mapping each seed to (notice index, offset of the seed's last character in the phrase) pairs."""
        automaton = ahocorasick.Automaton()
        for notice_index, notice in enumerate(self.notices):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed = notice.phrase[start:end]
                automaton.add_word(
                    seed, [*automaton.get(seed, []), (notice_index, end - 1)]
                )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _patterns(self) -> list[list[regex.Pattern]]:
        """Each notice's fuzzy patterns, indexed by allowed edit distance from 0 to ``max_edits``."""
        return [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self.notices
        ]

    def _candidates(self, padded: str) -> Iterator[tuple[int, int, int]]:
        """Yield word-aligned spans whose start and length are within ``max_edits`` of those implied by a seed match."""
        for position, seed_entries in self._seeds.iter(padded):
            for notice_index, seed_offset in seed_entries:
                notice = self.notices[notice_index]
                expected_start = position - seed_offset
                max_edits = notice.max_edits
                length = len(notice.phrase)
                for start in range(
                    max(expected_start - max_edits, 1),
                    min(expected_start + max_edits + 1, len(padded)),
                ):
                    if padded[start - 1] == " ":
                        for end in range(
                            start + length - max_edits,
                            min(start + length + max_edits + 1, len(padded)),
                        ):
                            if padded[end] == " ":
                                yield notice_index, start, end

    def _verified(self, padded: str) -> Iterator[tuple[int, int, int, int]]:
        for notice_index, start, end in set(self._candidates(padded)):
            patterns, candidate = self._patterns[notice_index], padded[start:end]
            if patterns[-1].fullmatch(candidate):
                yield next(
                    n
                    for n, pattern in enumerate(patterns)
                    if pattern.fullmatch(candidate)
                ), start, end, notice_index

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Return the word count and the matches in text order. Where a notice's matches overlap, keep the fewest edits."""
        normalized = _normalize_text(text)
        padded = f" {normalized} "
        covered_positions = defaultdict(set)
        matches = []
        for edits, start, end, notice_index in sorted(self._verified(padded)):
            if covered_positions[notice_index].isdisjoint(range(start, end)):
                covered_positions[notice_index].update(range(start, end))
                matches.append((start, end, notice_index, edits))
        return normalized.count(" ") + bool(normalized), (
            list(self._located(text, padded, sorted(matches))) if matches else []
        )

    def _located(
        self, text: str, padded: str, matches: list[tuple[int, int, int, int]]
    ) -> Iterator[dict]:
        word_spans = [word.span() for word in _WORD.finditer(text)]
        spaces = np.flatnonzero(
            np.frombuffer(padded.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        for start, end, notice_index, edits in matches:
            notice, (first_word, end_word) = (
                self.notices[notice_index],
                np.searchsorted(spaces, [start - 1, end]).tolist(),
            )
            yield {
                "label": notice.label,
                "phrase": notice.phrase,
                "edits": edits,
                "similarity": 1 - edits / len(notice.phrase),
                "first_word": first_word,
                "start": word_spans[first_word][0],
                "end": word_spans[end_word - 1][1],
            }

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        n_words, matches = zip(*map(self.scan, chunk["text"].to_pylist()))
        return {"doc_id": chunk["doc_id"], "n_words": n_words, "matches": matches}


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``matches`` in text order for each row.

    Each match has the notice's ``label`` and ``phrase``, the edit distance ``edits``, a normalized ``similarity`` from
    0 to 1, the index of its ``first_word``, and its span in code points from ``start`` to ``end`` (exclusive). All
    positions are zero-based. Null and empty texts have no words and no matches. Rows are scanned independently, so null
    and duplicate ids pass through.
    Long texts are not truncated, and empty input returns no rows.
    """
    return map_chunks(
        select_texts(docs),
        NoticeFinder(notices),
        f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>",
    )


def format_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")
