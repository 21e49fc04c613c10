"""Removing boilerplate lines by their templates, in built-in expressions only.

Lines are sorted into the leaves of a fixed-depth tree, as in the Drain log parser (He et al., 2017): first by their
number of tokens, then by their leading tokens. Tokens with digits are wildcards from the start. Drain then merges
similar lines one after another; here a leaf counts its tokens by position, which needs no order and so works on a
leaf of any size. A line's *backbone* is its best supported tokens, and a token with at most half the backbone's
support is a variable field. "Posted by our editor Ann on 3 May" becomes "Posted by our editor <*> on <*> <*>".

A short line can repeat by chance, so it takes several documents to make it boilerplate. A long line is a *passage*:
a second document with the same words holds a copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, quoted
from tallymill.llm.frames import let, prepare_lookup_table
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

WILDCARD = "<*>"
_TOKEN_WITH_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_TOKEN_WITHOUT_DIGIT = "(?<![^ ])[^ 0-9]++(?![^ ])"
# Up to so many distinct lines of a leaf are compared within one row, which spares shuffling each of their tokens.
_SHAPES_IN_A_ROW = 4


@dataclass(frozen=True)
class TemplateConfig:
    """How lines are generalized, and in how many documents a template must occur to be boilerplate.

    The backbone is ``similarity`` of a line's tokens, and at least one more than the leading ones. Fewer leading
    tokens let fields vary earlier in a line, at the cost of more lines to compare.

    A line of more than ``short_line_tokens`` also recurs if just two documents have it with only its numbers changed.
    If most of its tokens have digits, it is a row of data, and must be repeated as written for that.
    """

    leading_tokens: int = 3
    similarity: float = 0.6
    min_documents: int = 5
    short_line_tokens: int = 50

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "needs leading_tokens >= 0, 0 < similarity <= 1 and min_documents >= 2"
            )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """The boilerplate of a corpus: each recurring ``template`` with ``n_documents``, ``n_lines``, ``first_doc_id``."""
    widest = F.max(F.struct("n_documents", "n_lines", "first_doc_id")).alias("widest")
    return (
        _aggregate_recurring_templates(_assign_templates(docs, tree), tree)
        .groupBy("template")
        .agg(widest)
        .select("template", "widest.*")
    )


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateConfig = TemplateConfig(), *, keep_first: bool = True
) -> DataFrame:
    """All rows and columns of ``docs``, with the lines of recurring templates removed from ``text``.

    ``n_lines`` (before) and ``n_dropped_lines`` are added, in place of any columns of those names. With
    ``keep_first``, the document with the smallest id keeps a template's lines, whatever their length, so that nothing
    leaves the corpus altogether.

    Lines end at line feeds, and tokens at spaces, tabs and carriage returns. Blank lines stay. A null text stays
    null, and like an empty one has no lines. Rows that share an id count as one document, and rows without an id as
    none, but each is cleaned by its own text. Very long texts and lines count whole. An empty table gives no rows.
    """
    lines = _assign_templates(docs, tree)
    recurring = prepare_lookup_table(
        _aggregate_recurring_templates(lines, tree).select(
            "template_id", "first_doc_id"
        )
    )
    stays = F.lit(keep_first) & F.expr("origin.doc_id <=> first_doc_id")
    dropped = lines.join(recurring, "template_id").filter(~stays)
    by_text = prepare_lookup_table(
        dropped.groupBy("origin").agg(F.collect_set("line_no").alias("dropped"))
    )

    rows = docs.select(
        F.struct("*").alias("row"),
        _origin_struct(),
        F.split("text", "\n").alias("lines"),
    )
    kept_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    )
    results = {
        "text": F.when(F.isnull("dropped"), F.col("row.text")).otherwise(
            F.array_join(kept_lines, "\n")
        ),
        "n_lines": F.expr("if(row.text != '', size(lines), 0)"),
        "n_dropped_lines": F.expr("coalesce(array_size(dropped), 0)"),
    }
    columns = {name: F.col(f"row.{quoted(name)}") for name in docs.columns} | results
    return rows.join(by_text, "origin", "left").select(alias_columns(**columns))


def _origin_struct() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("origin")


def _mask_numeric_tokens(tokens: Column) -> Column:
    return F.regexp_replace(F.array_join(tokens, " "), _TOKEN_WITH_DIGIT, WILDCARD)


def _tokenize_lines(docs: DataFrame, tree: TemplateConfig) -> DataFrame:
    """The lines that are not blank, each with its ``tokens``, its ``leaf`` and whether it ``is_long``."""
    spaced = F.replace(
        F.replace("text", F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return (
        docs.select(_origin_struct(), "text")
        .select("origin", F.posexplode(F.split(spaced, "\n")).alias("line_no", "line"))
        .filter(F.trim("line") != "")
        .withColumn("tokens", F.array_remove(F.split("line", " "), ""))
        .withColumn(
            "leaf",
            F.xxhash64(
                F.size("tokens"),
                _mask_numeric_tokens(F.slice("tokens", 1, tree.leading_tokens)),
            ),
        )
        .withColumn("is_long", F.size("tokens") > tree.short_line_tokens)
    )


def _min_document_count(is_passage: str, tree: TemplateConfig) -> Column:
    return F.when(F.col(is_passage), 2).otherwise(tree.min_documents)


def _shape_columns() -> list[Column]:
    """A line's ``shape``, in which numbers are masked, and if it is a long row of data, that ``row`` as written."""
    has_words = F.col("line").rlike(_TOKEN_WITHOUT_DIGIT)
    written = F.array_join("tokens", " ")
    masked = _mask_numeric_tokens(F.col("tokens"))
    # Unrelated rows of data look alike once masked.
    is_row = (
        F.col("is_long")
        & has_words
        & (2 * F.regexp_count("line", F.lit(_TOKEN_WITH_DIGIT)) > F.size("tokens"))
    )
    # A line of nothing but numbers is data too, and recurs only if the numbers do.
    return alias_columns(
        shape=F.when(has_words, masked).otherwise(written), row=F.when(is_row, written)
    )


def _assign_templates(docs: DataFrame, tree: TemplateConfig) -> DataFrame:
    """Each line under its ``template`` if its leaf has enough lines for one to recur, and each passage under itself."""
    lines = _tokenize_lines(docs, tree)
    leaves = (
        lines.groupBy("leaf", "is_long")
        .count()
        .filter(F.col("count") >= _min_document_count("is_long", tree))
    )
    busy = prepare_lookup_table(
        leaves.select("leaf", (F.col("count") >= tree.min_documents).alias("is_full"))
    )
    shaped = materialize(
        lines.join(busy, "leaf").select(
            "origin", "line_no", "leaf", "is_long", "is_full", *_shape_columns()
        )
    )

    varying = shaped.filter("is_full").withColumn("shape_id", _digest("shape"))
    templates = materialize(
        _derive_templates(
            materialize(varying.groupBy("leaf", "shape_id", "shape").count()), tree
        )
    )
    generalized = varying.join(broadcast_if_small(templates), "shape_id").withColumn(
        "is_passage", F.lit(False)
    )
    # No template starts with a line break, so a passage never shares the id of one.
    passage = F.coalesce("row", "shape")
    itself = alias_columns(
        template=passage,
        template_id=_digest(F.concat(F.lit("\n"), passage)),
        is_passage="true",
    )
    passages = shaped.filter("is_long").select("origin", "line_no", *itself)
    return passages.union(generalized.select(passages.columns))


def _digest(text: str | Column) -> Column:
    return F.unhex(F.md5(text))


def _field_support_small_leaves(shapes: DataFrame) -> DataFrame:
    """The same ``fields`` as from ``_fields_of_large_leaves``, by comparing each line with the others of its leaf."""
    leaves = shapes.groupBy("leaf").agg(
        *alias_columns(members="collect_list(struct(shape_id, shape, count))")
    )
    peers = "transform(members, line -> struct(line.shape_id, line.count, split(line.shape, ' ') AS tokens))"
    support = "aggregate(peers, 0L, (total, peer) -> total + if(get(peer.tokens, place) = token, peer.count, 0))"
    field = f"named_struct('position', place, 'token', token, 'support', {support})"
    lines = leaves.select(alias_columns(peers=peers)).select("peers", F.inline("peers"))
    return lines.select(
        "shape_id",
        *alias_columns(fields=f"transform(tokens, (token, place) -> {field})"),
    )


def _field_support_large_leaves(shapes: DataFrame) -> DataFrame:
    """Each line's ``fields``: its tokens by position, with the number of lines in its leaf that support them."""
    tokens = shapes.select(
        "leaf",
        "shape_id",
        "count",
        F.posexplode(F.split("shape", " ")).alias("position", "token"),
    )
    tokens = tokens.withColumn("node", F.xxhash64("leaf", "position", "token"))
    # A token that only one distinct line has needs no entry: its support is that line's count.
    shared = (
        tokens.groupBy("node")
        .agg(*alias_columns(support="sum(count)", shapes="count(*)"))
        .filter("shapes > 1")
    )
    field = F.struct(
        "position", "token", F.coalesce("support", "count").alias("support")
    )
    return (
        tokens.join(prepare_lookup_table(shared.drop("shapes")), "node", "left")
        .groupBy("shape_id")
        .agg(F.sort_array(F.collect_list(field)).alias("fields"))
    )


def _derive_templates(shapes: DataFrame, tree: TemplateConfig) -> DataFrame:
    """The ``template`` and ``template_id`` of each distinct line, given with its leaf and its count."""
    large = prepare_lookup_table(
        shapes.groupBy("leaf")
        .count()
        .filter(F.col("count") > _SHAPES_IN_A_ROW)
        .select("leaf")
    )
    lines = _field_support_large_leaves(
        shapes.join(large, "leaf", "left_semi")
    ).unionByName(_field_support_small_leaves(shapes.join(large, "leaf", "left_anti")))
    n_tokens = F.size("fields")
    backbone = F.least(
        n_tokens,
        F.greatest(F.ceil(n_tokens * tree.similarity), F.lit(tree.leading_tokens + 1)),
    )
    template = let(
        F.element_at(F.sort_array("fields.support", asc=False), backbone.cast("int")),
        lambda support: F.transform(
            "fields",
            lambda field: F.when(
                2 * field["support"] > support, field["token"]
            ).otherwise(WILDCARD),
        ),
    )
    templates = lines.select("shape_id", F.array_join(template, " ").alias("template"))
    return templates.withColumn("template_id", _digest("template"))


def _aggregate_recurring_templates(lines: DataFrame, tree: TemplateConfig) -> DataFrame:
    is_passage = F.bool_or("is_passage").alias("is_passage")
    per_document = lines.groupBy("template_id", "origin.doc_id").agg(
        is_passage, *alias_columns(template="min(template)", n="count(*)")
    )
    templates = per_document.groupBy("template_id").agg(
        is_passage,
        *alias_columns(
            template="min(template)",
            n_documents="count(doc_id)",
            n_lines="sum(n)",
            first_doc_id="min(doc_id)",
        ),
    )
    return templates.filter(
        F.col("n_documents") >= _min_document_count("is_passage", tree)
    )
