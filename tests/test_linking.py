"""Tests for similarity joins and one-to-one record linkage. All company names are fictional."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from tallymill.jobs.linking import company_linking_job
from tallymill.operators import linking
from tallymill.operators.similarity import set_similarity_join
from tallymill.sinks.outputs import OutputFolder
from tests.support import collect_by_key, values


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def reference_greedy_links(left: list[str], right: list[str]) -> dict:
    left_trigrams, right_trigrams = (
        [{name[n : n + 3] for n in range(len(name) - 2)} for name in names]
        for names in (left, right)
    )
    pairs = [
        (-jaccard(a, b), i, j)
        for i, a in enumerate(left_trigrams)
        for j, b in enumerate(right_trigrams)
        if jaccard(a, b) >= 0.5
    ]
    links = {}
    matched_right_ids = set()
    candidate_counts = Counter(i for _, i, _ in pairs)
    for negated_similarity, i, j in sorted(pairs):
        if i not in links and j not in matched_right_ids:
            links[i] = j, float(-negated_similarity)
            matched_right_ids.add(j)
    return {
        i: (*links.get(i, (None, None)), candidate_counts[i]) for i in range(len(left))
    }


def linked(spark, left: list[str], right: list[str]) -> dict:
    input_dfs = (
        spark.createDataFrame(pa.table({"id": range(len(names)), "name": names}))
        for names in (left, right)
    )
    return collect_by_key(
        linking.link_by_name(*input_dfs, 0.5),
        "left_id",
        "right_id similarity candidate_count",
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "1"])
def test_prefix_filtering_with_salting_finds_each_similar_pair_once(spark, threshold):
    rng = Random(1)
    left, right = (
        [rng.sample(range(14), rng.randrange(1, 11)) for _ in range(120)]
        for _ in range(2)
    )
    input_dfs = (
        spark.createDataFrame(pa.table({"set_id": range(120), "elements": sets}))
        for sets in (left, right)
    )
    matches_df = set_similarity_join(
        *input_dfs, Decimal(threshold), pairs_per_slice=200
    )
    pairs = [
        (i, j, jaccard(set(a), set(b)))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
    ]
    expected = [
        (i, j, float(similarity))
        for i, j, similarity in pairs
        if similarity >= Fraction(threshold)
    ]
    assert values(matches_df, "left_set right_set similarity") == expected != []


def test_links_match_greedy_reference_with_ties_and_duplicate_names(spark):
    rng = Random(2)
    left, right = (
        ["".join(rng.choices("aab", k=rng.randrange(2, 7))) for _ in range(n)]
        for n in (70, 60)
    )
    assert linked(spark, left, right) == reference_greedy_links(left, right)


def test_many_duplicate_names_on_either_side_converge_in_two_iterations(spark):
    left = (
        ["quorvexholdings"] * 150
        + ["zimbralworks"] * 100
        + [f"plandorfreight{n}" for n in range(100)]
    )
    right = (
        ["quorvexholdings"] * 120
        + [f"zimbralworks{n}" for n in range(90)]
        + ["plandorfreight"] * 80
    )
    with patch.object(
        linking, "_certain_links", wraps=linking._certain_links
    ) as certain_links_spy:
        assert linked(spark, left, right) == reference_greedy_links(left, right)
    assert certain_links_spy.call_count == 2


def test_linking_job_skips_already_linked_records_and_publishes_unmatched_ones(
    spark, company, output
):
    already_linked_id, matching_id, unmatched_id = (
        company.customer(name) for name in ("Vexmor Ltd", "ÄRLO & Sons", "Unrelated")
    )
    companies = {
        "1": {"name": "Vexmor", "customer_id": str(already_linked_id)},
        "10": {"name": "ärlo-sons", "customer_id": "999"},
        "9": {"name": "Ärlo Sons"},
        "3": {"name": "Vexmor Ltd"},
        "4": {},
    }
    company.records("companies", "2026-05-01", companies)
    assert collect_by_key(
        company_linking_job(spark, company.save(), output),
        "company_id",
        "customer_id status",
    ) == {
        "10": (matching_id, "linked"),
        "9": (None, "taken"),
        "3": (None, "no_candidate"),
        "4": (None, "no_candidate"),
    }
    store = OutputFolder(spark, output)
    assert values(store.read("links"), "company_name customer_name similarity") == [
        ("ärlo-sons", "ÄRLO & Sons", 1)
    ]
    assert values(store.read("unlinked_customers"), "customer_id") == [(unmatched_id,)]
    assert store.read("unlinked_companies").count() == 3
