"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

from random import Random
from unittest.mock import patch

import pytest

from tallymill.llm import decontamination
from tallymill.llm.decontamination import find_benchmark_matches, detect_contamination
from tallymill.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    read_sample_rows,
    read_sample_texts,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key, pick, records, values

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {2} {4} and {1} walks {3} {4}. {0} waits for {1}. How much farther than {1} does {0} walk?"
ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", 5, 3, "km")
SHORT_ITEM = "which river flows through the capital"
LONG_ITEM = random_text(Random(1), 60)
MEAN_ITEM = "What is the mean of 12, 15, 19, 22, 27, 31, 36, 40 and 44?"
SERIES_ITEM = "2, 4, 8, 16, 32, 64, 128, 256, 512, 1024: which number comes next?"
MODE_QUESTION_TEMPLATE = "{} rolls a die and notes what {} sees on it: {}"
CHINESE_QUESTION_TEMPLATE = (
    "小明有{}个苹果，他给了小红{}个，又买了{}个，请问他现在还有多少个苹果？"
)
INSTRUCTION = "read the following question with great care and then answer it in a single short sentence please"
INSTRUCTION_ITEM_BODIES = [random_text(Random(n), 10) for n in range(10, 14)]

CONTAMINATED_TEXTS = {
    "four words": f"{random_text(Random(6), 9)} who wrote Finnegans Wake {random_text(Random(7), 9)}",
    "three words as a sentence": "So tell me. Yes or no?",
    "no spaces": f"练习题{CHINESE_QUESTION_TEMPLATE.format(5, 2, 7)}答案见后",
    "no spaces and other numbers": CHINESE_QUESTION_TEMPLATE.format(12, "三", 40),
    "arithmetic with other numbers": "Compute 3 + 8 * 2 - 45 / 9 + 10 - 1",
    "other numbers and units": "Convert 12 yards 2 feet to cm",
    "one word and a list, whole": "Sort 9, 4, 17, 2, 30, 8, 11, 6, 25, 1",
    "a question without its instruction": INSTRUCTION_ITEM_BODIES[1],
    "a question with its instruction": f"{INSTRUCTION} {INSTRUCTION_ITEM_BODIES[2]}",
    "verbatim": ITEM,
    "inside other text": f"{random_text(Random(2), 50)}\n{ITEM} {random_text(Random(3), 50)}",
    "other parameters": QUESTION_TEMPLATE.format(
        "Émile", "Dana", "1,200.5", "seven", "miles"
    ),
    "lower case": ITEM.lower(),
    "upper case and other punctuation": ITEM.upper().replace(" ", " | "),
    "short item": f"Tell me: Which river flows through the capital? {random_text(Random(4), 9)}",
    "a passage of a long item": " ".join(LONG_ITEM.split()[20:33]),
    "verbatim but for an inconsistent end": ITEM.replace(
        "Alice walks 5 km and Bob", "Zoe walks 5 m and Zoe", 1
    ),
    "with a word put in": " ".join(
        [*LONG_ITEM.split()[:9], "indeed", *LONG_ITEM.split()[9:18]]
    ),
    "many numbers, all changed": "Try this. What is the mean of 3, 5, 8, 13, 21, 34, 55, 89 and 144?",
    "many numbers before the words": "3, 6, 9, 12, 15, 18, 21, 24, 27, 30: which number comes next?",
    "consistent but for a list at the end": MODE_QUESTION_TEMPLATE.format(
        "Bob", "Bob", " ".join(map(str, range(40, 54)))
    ),
}
CLEAN_TEXTS = {
    "unrelated": random_text(Random(5), 300),
    "a new name in every slot": (
        "Ann walks 2 km and Ben walks 9 miles. Cy waits for Di. How much farther than Ed does Flo walk?"
    ),
    "other verbs": ITEM.replace("walk", "swim").replace("farther", "longer"),
    "too short a passage": " ".join(LONG_ITEM.split()[20:32]),
    "another table of numbers": " ".join(map(str, range(100, 130))),
    "a table that shares eight numbers": " ".join(
        map(str, [*range(20, 28), *range(100, 122)])
    ),
    "many numbers in another question": "Who won the draw with 3, 5, 8, 13, 21, 34, 55, 89 and 144?",
    "only the opening of many numbers": "What is the mean of 3, 5, 8, 13, 21 if we round it down?",
    "many numbers at another place": "What is the mean of 3, 5, 8 or else of 1, 3, 5, 8, 13, 21, 34, 55, 89 and 144?",
    "three words inside a sentence": "They never say yes or no to anything.",
    "four words about something else": "Who wrote Moby Dick?",
    "arithmetic with other operators": "Compute 3 - 8 / 2 + 45 * 9 - 10 + 1",
    "one word and a shorter list": "Sort 9, 4, 17, 2, 30, 8, 11, 6, 25 by size",
    "a shared instruction before another question": f"{INSTRUCTION} {random_text(Random(8), 10)}",
    "first half": " ".join(SHORT_ITEM.split()[:3]),
    "second half": " ".join(SHORT_ITEM.split()[3:]),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    numbers = " ".join(map(str, range(30)))
    items = [
        (7, ITEM),
        (8, ITEM),
        (9, SHORT_ITEM),
        (10, LONG_ITEM),
        (11, numbers),
        (12, "yes or no"),
        (13, None),
    ]
    items += [
        (14, MEAN_ITEM),
        (15, SERIES_ITEM),
        (16, MODE_QUESTION_TEMPLATE.format("Ann", "Ann", "5 4 3 2 1" + " 6" * 9)),
    ]
    extra_questions = [
        "Who wrote Finnegans Wake?",
        CHINESE_QUESTION_TEMPLATE.format(5, 2, 7),
        "Compute 12 + 7 * 3 - 18 / 6 + 41 - 9",
    ]
    extra_questions += [
        "Convert 5 km 300 m to miles",
        "Sort 5, 3, 9, 1, 7, 2, 8, 4, 6, 0",
    ]
    items += enumerate(
        [
            *extra_questions,
            *(f"{INSTRUCTION} {question}" for question in INSTRUCTION_ITEM_BODIES),
        ],
        20,
    )
    cases = CONTAMINATED_TEXTS | CLEAN_TEXTS
    result_df = detect_contamination(
        documents(spark, cases.values()).coalesce(1), table(spark, items, ITEM_SCHEMA)
    )
    return dict(zip(cases, records(result_df.orderBy("doc_id")), strict=True))


@pytest.mark.parametrize("case", CONTAMINATED_TEXTS | CLEAN_TEXTS)
def test_flags_only_contaminated_documents(verdicts, case):
    assert verdicts[case]["contaminated"] == (case in CONTAMINATED_TEXTS)


def test_match_reports_position_and_changed_slots(verdicts):
    columns = "n_items item_id coverage slot_consistency changed_slots first_word"
    assert pick(verdicts["inside other text"], columns) == (1, 7, 1, 1, 0, 50)
    assert pick(verdicts["other parameters"], columns) == (1, 7, 1, 1, 10, 0)
    assert pick(verdicts["many numbers, all changed"], columns) == (1, 14, 1, 1, 9, 2)
    assert pick(verdicts["unrelated"], columns) == (0, *[None] * 5)


def reference_matched_words(document: str, item: str) -> int:
    """Count the item's words covered by 8-grams that also occur in the document, after masking numbers, names and units."""

    def masked_ngrams(text: str) -> list[tuple]:
        words = [
            (
                "#"
                if w.isdigit()
                else "N" if w.istitle() else "U" if w in ("kg", "km") else w
            )
            for w in text.split()
        ]
        return [tuple(words[start : start + 8]) for start in range(len(words) - 7)]

    document_ngrams = set(masked_ngrams(document))
    return len(
        {
            start + offset
            for start, ngram in enumerate(masked_ngrams(item))
            if ngram in document_ngrams
            for offset in range(8)
        }
    )


def test_reparameterized_and_truncated_questions_match_brute_force(spark):
    rng = Random(1)

    def make_template() -> str:
        slots = rng.choices(
            ["{0}", "{1}", "{2} {5}", "{3}", "{4}"], k=rng.randrange(3, 8)
        )
        return " ".join(
            f"{random_text(rng, rng.randrange(2, 5))} {slot}" for slot in slots
        )

    def render(template: str) -> str:
        names = rng.sample(["Ann", "Bo", "Cy", "Di", "Ed"], 2)
        return template.format(
            *names, *rng.sample(range(999), 3), rng.choice(["kg", "km"])
        )

    templates = [make_template() for _ in range(80)]
    items, texts = list(map(render, templates)), [
        f"{random_text(rng, 20)} {render(template)} {random_text(rng, 5)}"
        for template in templates
    ]
    texts += [
        " ".join(render(template).split()[: rng.randrange(8, 18)])
        for template in templates
    ]
    matched_words = {
        (d, i): reference_matched_words(text, item)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = [
        (d, i, n)
        for (d, i), n in matched_words.items()
        if n >= 13 or 5 * n >= 4 * len(items[i].split())
    ]
    matches_df = find_benchmark_matches(
        documents(spark, texts), table(spark, enumerate(items), ITEM_SCHEMA)
    )
    assert values(matches_df, "doc_id item_id matched_words") == expected
    assert [row[:2] for row in expected[:80]] == [
        (n, n) for n in range(80)
    ] and 100 < len(expected) < 150


def test_shared_instruction_causes_no_false_matches_or_join_explosion(spark):
    rng = Random(2)
    items, texts = (
        [f"{INSTRUCTION} {random_text(rng, 12)}" for _ in range(1000)] for _ in range(2)
    )
    with patch.object(
        decontamination, "_alignments", wraps=decontamination._alignments
    ) as alignments_spy:
        matches_df = find_benchmark_matches(
            documents(spark, [*texts, items[5]]),
            table(spark, enumerate(items), ITEM_SCHEMA),
        )
    assert values(matches_df, "doc_id item_id coverage") == [(1000, 5, 1)]
    assert alignments_spy.call_args.args[0].count() < 5000


def test_breaks_ties_by_smallest_item_id(spark):
    first = random_text(Random(1), 20)
    second = random_text(Random(2), 20)
    result_df = detect_contamination(
        documents(spark, [f"{first} {second}"]),
        table(spark, [(9, first), (4, second)], ITEM_SCHEMA),
    )
    assert values(result_df, "n_items item_id") == [(2, 4)]


def test_flags_all_sample_documents_containing_verbatim_items(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    items = [row["text"] for row in read_sample_rows(data_dir, "benchmark")]
    verbatim_ids = {
        doc_id
        for doc_id, text in read_sample_texts(data_dir).items()
        if any(item in text for item in items)
    }
    flags = collect_by_key(
        benchmark_contamination(spark, str(data_dir)), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id, flag in flags.items() if flag}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= 2
    )


def test_returns_one_result_per_edge_case_row(spark):
    items_df = with_conflicting_columns(
        table(spark, [(None, LONG_TEXT[70_000:71_000]), (1, ""), (1, "")], ITEM_SCHEMA)
    )
    actual = values(
        detect_contamination(edge_case_documents(spark), items_df),
        "doc_id contaminated",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and [
        doc_id for doc_id, flag in actual if flag
    ] == [2**63 - 1]


def test_matches_changed_number_list_with_null_ids(spark):
    docs_df = table(spark, [(None, CONTAMINATED_TEXTS["many numbers, all changed"])])
    assert values(
        detect_contamination(docs_df, table(spark, [(None, MEAN_ITEM)], ITEM_SCHEMA)),
        "matched_words",
    ) == [(15,)]


def test_handles_empty_documents_or_items_table(spark):
    assert values(
        detect_contamination(documents(spark, [ITEM]), table(spark, [], ITEM_SCHEMA)),
        "contaminated",
    ) == [(False,)]
    assert detect_contamination(
        documents(spark, []), table(spark, [(1, ITEM)], ITEM_SCHEMA)
    ).isEmpty()
