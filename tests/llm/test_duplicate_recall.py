"""Check the pipeline's deduplication recall against an exact similarity join on the largest sample dataset."""

from collections import Counter, defaultdict
from itertools import chain
from math import ceil

import corpus_pipeline
from tallymill.llm.queries import read_corpus_table
from tallymill.runtime.scratch import materialize
from tests.llm.corpus import read_sample_rows


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    width = min(size, len(words))
    return frozenset(map(hash, zip(*(words[start:] for start in range(width)))))


def exact_similar_pairs(shingle_sets: dict[int, frozenset]) -> list[tuple[int, int]]:
    """Return all pairs with Jaccard similarity >= 0.8. Prefix filtering is safe because such sets overlap in their rarest 20%."""
    inverted_index = defaultdict(list)
    pairs = []
    frequency = Counter(chain.from_iterable(shingle_sets.values()))
    for doc_id, doc_shingles in shingle_sets.items():
        prefix = sorted(sorted(doc_shingles), key=frequency.get)[
            : ceil(len(doc_shingles) / 5) + 1
        ]
        for other_id in {
            other_id for shingle in prefix for other_id in inverted_index[shingle]
        }:
            if 100 * len(doc_shingles & shingle_sets[other_id]) >= 80 * len(
                doc_shingles | shingle_sets[other_id]
            ):
                pairs.append((other_id, doc_id))
        for shingle in prefix:
            inverted_index[shingle].append(doc_id)
    return pairs


def connected_components(pairs: list[tuple[int, int]]) -> dict[int, int]:
    components = {doc_id: doc_id for pair in pairs for doc_id in pair}
    while unmerged_pairs := [
        pair for pair in pairs if components[pair[0]] != components[pair[1]]
    ]:
        for left, right in unmerged_pairs:
            components[left] = components[right] = min(
                components[left], components[right]
            )
    return components


def test_line_and_near_dedup_keep_one_document_per_component(
    spark, sample_data, record_property
):
    data_dir = sample_data / "sf0.1"
    pairs = exact_similar_pairs(
        {
            row["doc_id"]: shingles(row["text"], 5)
            for row in read_sample_rows(data_dir, "documents")
        }
    )
    docs_df = read_corpus_table(spark, str(data_dir), "documents")
    cleaned_df = materialize(
        corpus_pipeline.drop_boilerplate(spark, docs_df, str(data_dir))
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, cleaned_df, str(data_dir)
    )
    input_ids, retained_ids = (
        set(df.select("doc_id").toArrow()["doc_id"].to_pylist())
        for df in (cleaned_df, deduplicated_df)
    )

    components = connected_components(pairs)
    retained_counts = Counter(
        components[doc_id] for doc_id in retained_ids & components.keys()
    )
    unique_ids = input_ids - components.keys()
    metrics = {
        "pairs": len(pairs),
        "pairs_kept_whole": sum(set(pair) <= retained_ids for pair in pairs),
        "groups_by_survivors": Counter(
            retained_counts[component_id] for component_id in set(components.values())
        ),
        "unique": len(unique_ids),
        "unique_dropped": len(unique_ids - retained_ids),
    }
    record_property("figures", metrics)
    assert pairs and metrics["pairs_kept_whole"] == 0, metrics
    assert metrics["groups_by_survivors"].keys() == {1}, metrics
    # Documents that differ mostly in their boilerplate become near-duplicates once it is removed.
    assert metrics["unique_dropped"] <= len(unique_ids) / 100, metrics
