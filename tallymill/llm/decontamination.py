"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

Numbers, names and units are *slots*. After replacing them with typed placeholders, "Alice ran 5 km" and "Bob ran 12
miles" have the same template. Sliding windows (word n-grams) of the document and item templates are hashed and joined
on the hash. The matches for one item at one offset form an alignment, which counts only if its slot substitutions are
consistent: Alice maps to Bob throughout.

Verbatim windows are also joined, so a copy is still detected when a case change defeats name detection. Verbatim
matches always count.

Two kinds of window are weak evidence: those that are mostly numbers and names match any list or table, and those shared
by many items are boilerplate instructions. They only extend an alignment anchored by another window, so a common phrase
never causes a many-to-many join of documents and items. An item with only weak windows is looked up by the one that is
rarest in the corpus, and must then match in full.

A fixed-size bitmap filters out nearly all non-matching windows before the join, which avoids shuffling the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.batches import (
    Columns,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    ranges,
)
from tallymill.llm.frames import prepare_lookup_table, select_texts
from tallymill.llm.words import (
    AlphanumericTokenizer,
    TokenizedTexts,
    find_sorted_indices,
    mix64,
    window_hashes,
)
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, currency and other quantities, including plurals and abbreviations.
UNIT_WORDS = """
    mm millimeter millimeters cm centimeter centimeters m meter meters metre metres km kilometer kilometers kilometre
    kilometres inch inches ft foot feet yd yard yards mile miles
    mg milligram milligrams g gram grams kg kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonnes
    ml milliliter milliliters l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    cent cents dollar dollars usd euro euros eur gbp yen rupee rupees
    percent degree degrees celsius fahrenheit mph kph watt watts volt volts joule joules acre acres hectare hectares
"""
# Common sentence-initial words, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    a an the this that these those each every all some any no both
    i you he she it we they my your his her its our their there
    what which who whom whose when where why how
    is are was were do does did has have had can could will would should
    and but or so if then because since while although however also now
    in on at by for from of to with after before during
    find calculate compute determine solve suppose assume given let write explain choose question answer
    add subtract multiply divide convert evaluate simplify factor round sort list name prove show
"""
# Operators that are tokenized as words between two numbers, and punctuation that delimits sentences.
OPERATORS = "+-*/^=<>×÷−"
_SENTENCE_MARKS = '\n.!?:"“”。！？：'

WORD, NUMBER, NAME, UNIT = range(4)
_BITMAP_BITS = 26
_SLOT_COUNT_SQL = f"size(filter(kinds, kind -> kind IN ({NUMBER}, {NAME})))"
_MATCH_DETAIL_COLUMNS = (
    "matched_words",
    "coverage",
    "slot_consistency",
    "changed_slots",
    "first_word",
)
_ITEM_WINDOWS_SCHEMA = """item_id long, item_words int, wording long, window long, template long, item_place int,
    item_values array<long>, kinds array<byte>, is_template boolean"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for flagging a document as contaminated by a benchmark item.

    The document's consistent alignments must cover ``min_matched_words`` of the item's words, or ``min_coverage`` of a
    short item. Words in a window shared by at least ``common_from_items`` items do not count towards these thresholds.

    An item shorter than ``window_words`` forms a single window. Below ``renamed_from_words``, its names are essential
    to its meaning and must be unchanged. Below ``embedded_from_words``, it could match by chance and must appear as a
    standalone sentence. The word lists are whitespace-separated and default to English.
    """

    window_words: int = 8
    renamed_from_words: int = 5
    embedded_from_words: int = 4
    common_from_items: int = 3
    min_matched_words: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.8
    number_words: str = NUMBER_WORDS
    unit_words: str = UNIT_WORDS
    sentence_openers: str = SENTENCE_OPENERS


class Canonicalizer:
    """Tokenize texts and classify each token as a plain word or a slot (number, name or unit)."""

    def __init__(self, matching: MatchConfig):
        self.matching = matching
        self.split = AlphanumericTokenizer(OPERATORS)

    @cached_property
    def _lexicon(self) -> tuple[np.ndarray, np.ndarray]:
        tokens = self.split(
            [
                self.matching.number_words,
                self.matching.unit_words,
                self.matching.sentence_openers,
            ]
        )
        hashes, first_indices = np.unique(tokens.hashes, return_index=True)
        return (
            hashes,
            np.array([NUMBER, UNIT, WORD], np.int8)[tokens.owners()[first_indices]],
        )

    def kinds(self, words: TokenizedTexts) -> np.ndarray:
        """Classify each token. Outside the lexicon, a leading digit indicates a number and capitalization a name."""
        first_char = words.code_points[words.starts].view("U1")
        second_char = words.code_points[words.starts + 1].view("U1")
        kinds = np.full(len(first_char), WORD, np.int8)
        kinds[np.strings.isupper(first_char) & np.strings.islower(second_char)] = NAME
        kinds[np.strings.isnumeric(first_char)] = NUMBER
        hashes, lexicon_kinds = self._lexicon
        lexicon_indices = find_sorted_indices(hashes, words.hashes)
        kinds[lexicon_indices >= 0] = lexicon_kinds[
            lexicon_indices[lexicon_indices >= 0]
        ]
        return kinds


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_benchmark_matches`` result for each row.

    Matches are ranked by highest coverage, then most matched words, fewest changed slots and smallest item id. The match
    columns are null for clean documents. Null and empty texts are clean, as are all documents if the benchmark is empty.
    Long texts are not truncated. Rows with the same id, including null, are evaluated together.
    """
    rank_key = F.struct(
        "coverage", "matched_words", -F.col("changed_slots"), F.bitwise_not("item_id")
    )
    best_matches = (
        find_benchmark_matches(docs, benchmark, matching)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.count("*").alias("n_items"),
            F.max_by(F.struct("item_id", *_MATCH_DETAIL_COLUMNS), rank_key).alias(
                "best"
            ),
        )
    )
    joined = (
        select_texts(docs)
        .select("doc_id")
        .join(prepare_lookup_table(best_matches), F.expr("doc_id <=> found_in"), "left")
    )
    return joined.select(
        "doc_id",
        *alias_columns(
            contaminated="n_items IS NOT NULL", n_items="coalesce(n_items, 0)"
        ),
        "best.*",
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

    ``matched_words`` and ``coverage`` measure how much of the item matched, ``changed_slots`` counts its slots with
    different values, and ``first_word`` is the zero-based word position of the match in the document. Case and
    punctuation are ignored. Items with identical text are deduplicated, keeping the smallest id.
    """
    canonicalizer = Canonicalizer(matching)
    items = select_texts(
        benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id"))
    )
    item_windows = map_chunks(
        items, partial(_extract_item_windows, canonicalizer), _ITEM_WINDOWS_SCHEMA
    )
    item_windows, item_profiles = _assign_window_roles(item_windows, matching)
    widths = [
        row[0] for row in item_windows.select(F.size("kinds")).distinct().collect()
    ]

    extract = partial(
        _extract_document_windows, canonicalizer, widths, _build_bitmap(item_windows)
    )
    doc_windows = materialize(
        map_chunks(
            select_texts(docs),
            extract,
            "doc_id long, window long, place int, values array<long>",
        )
    )
    alignments = _alignments(_match_windows(doc_windows, item_windows), matching)
    accepted = F.when(
        F.col("slot_consistency") >= matching.min_consistency, F.col("words")
    ).otherwise(F.col("verbatim"))
    words = alignments.select("*", F.inline(accepted))
    matches = words.groupBy("doc_id", "item").agg(
        *alias_columns(
            places="collect_set(item_place)",
            slot_consistency="min(slot_consistency)",
            changed_slots="size(collect_set(if(item_value != value, item_place, NULL)))",
            first_word="min(offset + item_place)",
        )
    )
    n_unshared_matched = F.size(F.array_except("places", "shared"))
    n_unshared = F.col("item.n_words") - F.size("shared")
    is_significant = (n_unshared >= matching.window_words) | (
        F.col("coverage") >= matching.min_coverage
    )
    is_covered = is_significant & (
        F.nvl(F.try_divide(n_unshared_matched, n_unshared), F.lit(1))
        >= matching.min_coverage
    )
    return (
        matches.join(broadcast_if_small(item_profiles), "item")
        .withColumns(
            {
                "matched_words": F.size("places"),
                "coverage": F.expr("size(places) / item.n_words"),
            }
        )
        .filter((n_unshared_matched >= matching.min_matched_words) | is_covered)
        .select("doc_id", "item.item_id", *_MATCH_DETAIL_COLUMNS)
    )


def _assign_window_roles(
    item_windows: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the windows with ``anchors`` and ``only_extends`` flags, and item profiles with ``shared`` word positions."""
    # Use a struct as the join key so that null ids compare equal.
    windows = materialize(
        item_windows.withColumn(
            "item", F.expr("struct(item_id, item_words AS n_words)")
        )
    )
    is_common = F.count_distinct("wording") >= matching.common_from_items
    mostly_slots = f"3 * {_SLOT_COUNT_SQL} > 2 * size(kinds)"
    roles = alias_columns(
        anchors=f"NOT (is_common OR {mostly_slots})",
        only_extends=f"is_common OR is_template AND {mostly_slots}",
    )
    windows = windows.join(
        windows.groupBy("template").agg(*alias_columns(is_common=is_common)), "template"
    ).select("*", *roles)
    common_positions = (
        "if(is_common, sequence(item_place, item_place + size(kinds) - 1), NULL)"
    )
    item_profiles = materialize(
        windows.groupBy("item").agg(
            *alias_columns(
                shared=f"array_distinct(flatten(collect_list({common_positions})))"
            ),
            *alias_columns(
                has_anchors="bool_or(anchors)",
                has_fixed_words=f"bool_or({_SLOT_COUNT_SQL} < size(kinds))",
            ),
        )
    )
    return (
        materialize(windows.join(item_profiles.drop("shared"), "item")),
        item_profiles,
    )


def _find_rarest_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """For each item without anchors, return its verbatim window and template window with the lowest corpus frequency."""
    unanchored = item_windows.filter("NOT has_anchors")
    window_counts = (
        doc_windows.join(broadcast_if_small(unanchored), "window", "left_semi")
        .groupBy("window")
        .count()
    )
    rank_key = "struct(nvl(count, 0) AS count, item_place, window)"
    predicates = "NOT is_template", "window = template AND has_fixed_words"
    least_frequent = F.array(
        *(F.expr(f"min(if({predicate}, {rank_key}, NULL))") for predicate in predicates)
    )
    rarest = (
        unanchored.join(window_counts, "window", "left")
        .groupBy("item")
        .agg(least_frequent.alias("rarest"))
    )
    return prepare_lookup_table(rarest.select("item", F.inline("rarest")))


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document windows to item windows on their hash.

    Extension-only windows are looked up only at the position implied by an anchor, so a table of numbers is never
    joined to every item that contains one.
    """
    alignment_key = ["doc_id", "item", *alias_columns(offset="place - item_place")]
    fallback_anchors = doc_windows.join(
        _find_rarest_windows(doc_windows, item_windows), "window"
    ).select(alignment_key)
    item_windows = broadcast_if_small(item_windows)
    matches = doc_windows.join(item_windows.filter("NOT only_extends"), "window")
    anchored = (
        matches.filter("anchors")
        .select(alignment_key)
        .union(fallback_anchors)
        .distinct()
    )
    join_key = F.struct("doc_id", "place", "window").alias("spot")
    extensions = anchored.join(item_windows.filter("only_extends"), "item")
    extensions = extensions.withColumn("place", F.expr("offset + item_place")).select(
        "*", join_key
    )
    return matches.unionByName(
        extensions.join(doc_windows.select(join_key, "values"), "spot").select(
            matches.columns
        )
    )


def _alignments(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Aggregate the matched words by document, item and offset, and compute each alignment's slot consistency.

    An alignment is scored without its extensions if it is inconsistent with them, or if it has no anchor and does not
    cover the whole item.
    """
    group_columns = ["doc_id", "item", "has_anchors"]
    words = matches.select("*", F.posexplode("kinds").alias("step", "kind")).select(
        *group_columns,
        "kind",
        "only_extends",
        *alias_columns(offset="place - item_place", item_place="item_place + step"),
        *alias_columns(
            item_value="item_values[step]",
            value="`values`[step]",
            is_verbatim="item_values = `values`",
        ),
    )
    word_sql = "struct(item_place, kind, item_value, value)"
    substitution_sql = "struct(kind, item_value, value)"
    can_extend = F.expr("has_anchors OR size(words) >= item.n_words")
    use_extensions = can_extend & (
        F.col("extended_consistency") >= matching.min_consistency
    )
    consistency = F.when(use_extensions, F.col("extended_consistency")).otherwise(
        _slot_consistency("core", "core_fillings")
    )
    return (
        words.groupBy(*group_columns, "offset")
        .agg(
            *alias_columns(
                words=f"collect_set({word_sql})",
                core=f"collect_set(if(only_extends, NULL, {word_sql}))",
            ),
            *alias_columns(verbatim=f"collect_set(if(is_verbatim, {word_sql}, NULL))"),
            *alias_columns(
                fillings=f"collect_set(if(kind = {WORD}, NULL, {substitution_sql}))"
            ),
            *alias_columns(
                core_fillings=f"collect_set(if(kind = {WORD} OR only_extends, NULL, {substitution_sql}))"
            ),
        )
        .withColumn("extended_consistency", _slot_consistency("words", "fillings"))
        .withColumn("slot_consistency", consistency)
        .withColumn(
            "words", F.when(use_extensions, F.col("words")).otherwise(F.col("core"))
        )
    )


def _slot_consistency(words: str, fillings: str) -> Column:
    """Return the fraction of non-conflicting slots in ``words``, given their distinct substitutions in ``fillings``.

    A slot conflicts if its item value maps to a different document value elsewhere in the alignment, or if it maps a
    second item name to the same document name.
    """
    names = F.expr(f"filter({fillings}, filling -> filling.kind = {NAME}).value")
    n_value_conflicts = F.size(fillings) - F.size(
        F.array_distinct(f"{fillings}.item_value")
    )
    n_name_collisions = F.size(names) - F.size(F.array_distinct(names))
    n_slots = F.expr(f"greatest(size(filter({words}, word -> word.kind != {WORD})), 1)")
    return (
        F.greatest(n_slots - n_value_conflicts - n_name_collisions, F.lit(0)) / n_slots
    )


def _build_bitmap(item_windows: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the leading bits of the window hashes. It takes 8 MiB regardless of benchmark size."""
    bit_indices = item_windows.select(
        F.shiftrightunsigned("window", 64 - _BITMAP_BITS).alias("bit")
    )
    masks = (
        bit_indices.groupBy(*alias_columns(word="bit >> 6"))
        .agg(*alias_columns(bits="bit_or(1L << int(bit & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(2**_BITMAP_BITS // 64, np.int64)
    bitmap[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _template_word_hashes(words: TokenizedTexts, kinds: np.ndarray) -> np.ndarray:
    return np.where(
        kinds == WORD, words.hashes, mix64(np.arange(4, dtype=np.uint64))[kinds]
    )


def _iter_window_hashes(
    words: TokenizedTexts, kinds: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start indices and hashes of the verbatim windows, then those of the template windows.

    Template windows without slots are skipped because they would duplicate the verbatim windows.
    """
    text_indices = words.owners()
    cumulative_slots = lengths_to_offsets(kinds != WORD)
    n_windows = max(len(text_indices) - width + 1, 0)
    within_text = text_indices[:n_windows] == text_indices[width - 1 :]
    n_slots = cumulative_slots[width:] - cumulative_slots[:n_windows]
    for hashes, is_valid in (words.hashes, within_text), (
        _template_word_hashes(words, kinds),
        within_text & (n_slots > 0),
    ):
        starts = np.flatnonzero(is_valid)
        yield starts, window_hashes(hashes, width)[starts]


def _concat_windows(
    window_groups: list[tuple[np.ndarray, np.ndarray, int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate groups of windows into flat arrays of start indices, hashes and widths."""
    starts, hashes, widths = zip(
        (np.empty(0, int), np.empty(0, np.uint64), 0), *window_groups
    )
    return (
        np.concatenate(starts),
        np.concatenate(hashes).view(np.int64),
        np.repeat(widths, list(map(len, starts))),
    )


def _extract_item_windows(
    canonicalizer: Canonicalizer, chunk: pa.RecordBatch
) -> Columns:
    matching = canonicalizer.matching
    words = canonicalizer.split(chunk["text"].to_pylist())
    kinds = canonicalizer.kinds(words)
    text_indices = words.owners()
    lengths = np.diff(words.offsets)
    item_widths = np.minimum(lengths, matching.window_words)
    allows_template = (lengths >= matching.renamed_from_words) | (
        np.bincount(text_indices, kinds == NAME, len(lengths)) == 0
    )
    window_groups = []
    template_flags = []
    template_hashes = []
    for width in set(item_widths.tolist()) - {0}:
        for is_template, (starts, hashes) in zip(
            (False, True), _iter_window_hashes(words, kinds, width)
        ):
            mask = ((item_widths == width) & (allows_template | (not is_template)))[
                text_indices[starts]
            ]
            window_groups.append((starts[mask], hashes[mask], width))
            template_flags += [is_template] * int(mask.sum())
            template_hashes += (
                window_hashes(_template_word_hashes(words, kinds), width)
                .view(np.int64)[starts[mask]]
                .tolist()
            )
    starts, hashes, widths = _concat_windows(window_groups)
    item_indices = text_indices[starts]
    word_indices = ranges(starts, widths)
    positional_hashes = mix64(words.hashes + ranges(0, lengths).view(np.uint64)).view(
        np.int64
    )
    return {
        "item_id": chunk["doc_id"].take(item_indices),
        "item_words": lengths[item_indices],
        "wording": np.diff(lengths_to_offsets(positional_hashes)[words.offsets])[
            item_indices
        ],
        "window": hashes,
        "template": template_hashes,
        "item_place": starts - words.offsets[item_indices],
        "item_values": to_list_array(
            lengths_to_offsets(widths), words.hashes[word_indices].view(np.int64)
        ),
        "kinds": to_list_array(lengths_to_offsets(widths), kinds[word_indices]),
        "is_template": template_flags,
    }


def _is_sentence_aligned(
    words: TokenizedTexts, starts: np.ndarray, width: int
) -> np.ndarray:
    delimiter_positions = np.flatnonzero(
        np.isin(words.code_points, list(map(ord, _SENTENCE_MARKS)))
    )
    sentence_starts = np.searchsorted(words.starts, delimiter_positions)
    return np.isin(starts, sentence_starts) & np.isin(starts + width, sentence_starts)


def _extract_document_windows(
    canonicalizer: Canonicalizer,
    item_widths: list[int],
    bitmap: np.ndarray,
    chunk: pa.RecordBatch,
) -> Columns:
    words = canonicalizer.split(chunk["text"].to_pylist())
    kinds = canonicalizer.kinds(words)
    window_groups = []
    for width in item_widths:
        for starts, hashes in _iter_window_hashes(words, kinds, width):
            bit_indices = hashes >> (64 - _BITMAP_BITS)
            candidates = np.flatnonzero(
                (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1
            )
            if width < canonicalizer.matching.embedded_from_words:
                candidates = candidates[
                    _is_sentence_aligned(words, starts[candidates], width)
                ]
            window_groups.append((starts[candidates], hashes[candidates], width))
    starts, hashes, widths = _concat_windows(window_groups)
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    return {
        "doc_id": chunk["doc_id"].take(text_indices),
        "window": hashes,
        "place": starts - words.offsets[text_indices],
        "values": to_list_array(
            lengths_to_offsets(widths),
            words.hashes[ranges(starts, widths)].view(np.int64),
        ),
    }
