"""Turning conversations into training examples with one trainable reply each, in built-in expressions only.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break. Inside a text, every
``<|`` gets a backslash between its two characters (and ``<\\|`` one more), so no text can open or close a turn or spell
any other control string. Roles are URL-encoded. Both steps can be undone exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.frames import let, prepare_lookup_table, coalesce_empty
from tallymill.operators.ordering import with_global_row_number


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a turn, and the role whose turns are trained on."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = {self.turn_start, self.turn_end}
        if len(markers) < 2 or not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in markers
        ):
            raise ValueError(
                "the markers must be two different strings of the form <|name|>"
            )

    @property
    def closing(self) -> str:
        return f"{self.turn_end}\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    train_on_end: bool = False,
    keep_unanswered: bool = False,
    block_turns: int = 128,
) -> DataFrame:
    """One example for each assistant turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An example has ``conv_id``, ``n_turns``, and as ``text`` the reply with all turns before it. The loss mask is the
    ``loss_chars`` code points from ``loss_start`` (counted from 0): the reply alone, and with ``train_on_end`` its
    end marker. With ``keep_unanswered``, a conversation that does not end in a reply gets a last example with an
    empty mask, so that every turn is in the output.

    A conversation is cut into ``n_blocks`` of ``block_turns``, and each example names the ``block`` (from 0) that it
    ends in. A task gathers the turns of one block and the finished text of each earlier one, so the examples of a long
    conversation are written by many tasks. The result is partitioned by ``conv_id`` and ``block``.

    Null roles and texts are empty. Turns without a number come last, and ties are ordered by role and text. Repeated
    rows are all kept. Rows without a ``conv_id`` form one conversation. A conversation must fit in a row, because
    its last example is all of it. Very long texts are kept whole, and an empty table gives no rows.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be at least 1")
    turn = F.struct(
        *alias_columns(
            unnumbered="turn IS NULL",
            turn="turn",
            role=coalesce_empty("role"),
            text=coalesce_empty("text"),
        )
    )
    blocks = (
        _split_into_blocks(
            turns.select("conv_id", turn.alias("turn")), template, block_turns
        )
        .groupBy("conv_id", "block")
        .agg(
            *alias_columns(
                n_blocks="max(n_blocks)", turns="sort_array(collect_list(turn))"
            ),
            *alias_columns(
                context="array_join(sort_array(collect_list(earlier)).text, '')"
            ),
        )
    )

    def reply_length(turn: Column) -> Column:
        return F.when(
            turn["role"] == template.trained_role, F.length(escape(turn["text"]))
        )

    replies = F.posexplode(F.transform("turns", reply_length)).alias(
        "index", "reply_chars"
    )
    ends = blocks.withColumn("written", _format_turns(F.col("turns"), template)).select(
        "*", replies
    )
    own_turns = F.col("index") + 1
    reply_chars = F.col("reply_chars")
    is_last = F.expr("block = n_blocks - 1") & (own_turns == F.size("written"))
    examples = ends.filter(reply_chars.isNotNull() | (F.lit(keep_unanswered) & is_last))
    return examples.withColumn(
        "text", F.concat("context", F.array_join(F.slice("written", 1, own_turns), ""))
    ).select(
        "conv_id",
        (F.col("block") * block_turns + own_turns).alias("n_turns"),
        "text",
        (
            F.length("text") - F.coalesce(reply_chars + len(template.closing), F.lit(0))
        ).alias("loss_start"),
        F.coalesce(
            reply_chars + (len(template.turn_end) if train_on_end else 0), F.lit(0)
        ).alias("loss_chars"),
        "block",
        "n_blocks",
    )


def _format_turns(turns: Column, template: ChatTemplate) -> Column:
    def written(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.turn_start), F.url_encode(turn["role"]), F.lit("\n")
        )
        return F.concat(header, escape(turn["text"]), F.lit(template.closing))

    return F.transform(turns, written)


def _split_into_blocks(
    turns: DataFrame, template: ChatTemplate, block_turns: int
) -> DataFrame:
    """Each ``turn`` under its block, and under each block the text of every ``earlier`` one of its conversation.

    Only conversations of several blocks have their turns numbered, by a sort that spreads them over ranges.
    """
    sizes = turns.groupBy(F.col("conv_id").alias("long_id")).agg(
        *alias_columns(size="count(*)")
    )
    long = prepare_lookup_table(sizes.filter(F.col("size") > block_turns))
    is_same = F.expr("conv_id <=> long_id")
    short = turns.join(long, is_same, "left_anti").select(
        "*", *alias_columns(block="0", n_blocks="1")
    )

    numbered = with_global_row_number(
        turns.join(long, is_same, "left_semi"), ["conv_id", "turn"], "place"
    )
    extents = numbered.groupBy(F.col("conv_id").alias("long_id")).agg(
        *alias_columns(start="min(place)", size="count(*)")
    )
    placed = numbered.join(prepare_lookup_table(extents), is_same).select(
        *turns.columns,
        *alias_columns(
            block=f"int((place - start) DIV {block_turns})",
            n_blocks=f"int((size - 1) DIV {block_turns}) + 1",
        ),
    )
    text = F.array_join(
        _format_turns(F.sort_array(F.collect_list("turn")), template), ""
    )
    finished = (
        placed.filter("block < n_blocks - 1")
        .groupBy("conv_id", "block", "n_blocks")
        .agg(text.alias("text"))
    )
    contexts = finished.withColumn("earlier", F.struct("block", "text")).select(
        "conv_id",
        "n_blocks",
        "earlier",
        F.expr("explode(sequence(block + 1, n_blocks - 1))").alias("block"),
    )
    return short.unionByName(placed).unionByName(contexts, allowMissingColumns=True)


def extract_masked_text() -> Column:
    """What lies under the loss mask of an example, unescaped."""
    return unescape(F.substring("text", F.col("loss_start") + 1, "loss_chars"))


def parse_turns(text: str | Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``text`` of each turn in an example, as they were before formatting."""

    def parsed(written: Column) -> Column:
        return let(
            F.split(F.substring_index(written, template.turn_end, 1), "\n", 2),
            lambda parts: F.struct(
                F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            ),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(template.turn_start)), ""), parsed
    )
