"""All chat turns in these tests, including the turn injection attempts, are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tallymill.llm.chat import (
    ChatTemplate,
    extract_masked_text,
    parse_turns,
    prefix_examples,
)
from tests.llm.corpus import LONG_TEXT, table, with_conflicting_columns
from tests.support import collect_by_key, one, records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversation(conv_id, *turns) -> list[tuple]:
    return [
        (conv_id, turn_no, role, text) for turn_no, (role, text) in enumerate(turns)
    ]


def collect_conversations(turns, **options) -> list[tuple]:
    examples = prefix_examples(turns, **options).orderBy("conv_id", "n_turns")
    rows = records(
        examples.select(
            "conv_id",
            parse_turns("text").alias("turns"),
            extract_masked_text().alias("reply"),
        )
    )
    return [
        (row["conv_id"], [tuple(turn.values()) for turn in row["turns"]], row["reply"])
        for row in rows
    ]


def test_each_reply_yields_one_example_with_all_preceding_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2+2?"),
        ("assistant", "4"),
    ]
    rows = make_conversation(1, *turns, ("user", "Thanks")) + make_conversation(
        2, ("user", "Anyone?")
    )
    answered = [(1, turns[:3], "Hello"), (1, turns, "4")]
    assert collect_conversations(table(spark, rows[::-1], TURN_SCHEMA)) == answered
    assert collect_conversations(
        table(spark, rows, TURN_SCHEMA), keep_unanswered=True
    ) == [
        *answered,
        (1, [*turns, ("user", "Thanks")], ""),
        (2, [("user", "Anyone?")], ""),
    ]


def test_loss_mask_counts_code_points_and_can_include_end_marker(spark):
    turns = table(
        spark, make_conversation(1, ("user", "😀"), ("model", "a<|b😀")), TURN_SCHEMA
    )
    example = one(
        prefix_examples(
            turns, ChatTemplate("<|s|>", "<|e|>", "model"), train_on_end=True
        )
    )
    assert example["text"] == "<|s|>user\n😀<|e|>\n<|s|>model\na<\\|b😀<|e|>\n"
    assert (
        example["text"][example["loss_start"] :][: example["loss_chars"]]
        == "a<\\|b😀<|e|>"
    )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        " ",
        "%+$1",
        "é",
    ]

    def adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    pairs = {
        conv_id: [
            (f"user{adversarial_text()}", adversarial_text()),
            ("assistant", adversarial_text()),
        ]
        for conv_id in range(500)
    }
    turns = table(
        spark,
        [
            row
            for conv_id, pair in pairs.items()
            for row in make_conversation(conv_id, *pair)
        ],
        TURN_SCHEMA,
    )
    assert collect_conversations(turns) == [
        (conv_id, pair, pair[1][1]) for conv_id, pair in pairs.items()
    ]
    assert {
        example["text"].count("<|") for example in records(prefix_examples(turns))
    } == {4}


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None, None, "assistant", LONG_TEXT),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
    ]
    turns = with_conflicting_columns(
        table(
            spark,
            [*rows, (None, 0, None, None), (3, 0, "assistant", None)],
            TURN_SCHEMA,
        )
    )
    assert collect_conversations(turns) == [
        (
            None,
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", LONG_TEXT),
            ],
            LONG_TEXT,
        ),
        (3, [("assistant", "")], ""),
    ]
    assert collect_conversations(table(spark, [], TURN_SCHEMA)) == []


def test_template_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate("[INST]", "[/INST]")


def test_long_conversation_yields_one_example_per_reply(spark):
    turns = [
        ("assistant" if turn_no % 2 else "user", str(turn_no)) for turn_no in range(400)
    ]
    expected = [(1, turns[: turn_no + 1], str(turn_no)) for turn_no in range(1, 400, 2)]
    assert (
        collect_conversations(
            table(spark, make_conversation(1, *turns)[::-1], TURN_SCHEMA)
        )
        == expected
    )


@pytest.mark.parametrize("block_turns", [1, 4])
def test_block_size_does_not_affect_examples(spark, block_turns):
    rng = Random(2)
    rows = [
        (
            conv_id,
            rng.choice([None, *range(6)]),
            rng.choice([None, "user", "assistant"]),
            rng.choice(texts),
        )
        for conv_id, n_turns in {None: 9, 1: 1, 2: 4, 3: 5, 4: 8, 5: 30}.items()
        for texts in [[None, "", "a", "<|im_end|>"]] * n_turns
    ]
    turns = with_conflicting_columns(table(spark, rows, TURN_SCHEMA))
    assert collect_conversations(
        turns, keep_unanswered=True, block_turns=block_turns
    ) == collect_conversations(turns, keep_unanswered=True)


def test_very_long_conversation_is_distributed_across_partitions(spark):
    turns = [
        ("assistant" if n % 2 else "user", sha256(bytes(n)).hexdigest())
        for n in range(5000)
    ]
    expected, hasher = {}, sha256()
    for n_turns, (role, text) in enumerate(turns, 1):
        hasher.update(f"<|im_start|>{role}\n{text}<|im_end|>\n".encode())
        if role == "assistant":
            expected[n_turns] = hasher.hexdigest()
    examples = prefix_examples(
        table(spark, make_conversation(1, *turns)[::-1], TURN_SCHEMA)
    )
    digests = examples.select(
        "n_turns",
        F.sha2("text", 256).alias("digest"),
        F.spark_partition_id().alias("task"),
    )
    actual = collect_by_key(digests, "n_turns", "digest task")
    assert {n_turns: digest for n_turns, (digest, _) in actual.items()} == expected
    assert len({partition_id for _, partition_id in actual.values()}) >= 3
