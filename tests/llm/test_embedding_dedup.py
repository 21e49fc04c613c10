import math
from unittest.mock import patch

import numpy as np
import pytest

from tallymill.llm import embedding_dedup
from tallymill.llm.embedding_dedup import CosineDedupConfig, group_similar_embeddings
from tallymill.llm.quantized import iter_candidate_pairs, quantize
from tallymill.llm.queries import embedding_duplicates
from tests.llm.corpus import read_sample_rows, table, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, session_settings, values

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
COLUMNS = "vec_id n_links component_id kept"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def reference_dedup(rows, threshold: float = 0.98) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency, components = (cosine_similarity_matrix(vectors) >= threshold) & (
        labels[:, None] == labels
    ), ids
    while (
        (next_components := np.where(adjacency, components, ids.max()).min(axis=1))
        != components
    ).any():
        components = next_components
    return sorted(
        zip(
            *(
                column.tolist()
                for column in (
                    ids,
                    adjacency.sum(axis=1) - 1,
                    components,
                    ids == components,
                )
            )
        )
    )


def make_near_threshold_vectors(
    n_vectors: int, n_dims: int, seed: int = 1
) -> np.ndarray:
    """Generate clusters of ten vectors with heavy-tailed centroids and within-cluster cosine similarities near 0.98."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_t(2, (n_vectors // 10, n_dims))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.tile(centroids, (10, 1)) + rng.normal(
        0, 0.143 / math.sqrt(n_dims), (n_vectors, n_dims)
    )


@pytest.mark.parametrize("width", [2, 64, 1100])
def test_quantization_error_bounds_give_full_recall_with_few_false_positives(width):
    vectors = make_near_threshold_vectors(1200, width)
    similarities = cosine_similarity_matrix(vectors)
    candidate_counts = np.zeros((1200, 1200), int)
    quantized = quantize(vectors)
    for rows, columns, mask in iter_candidate_pairs(quantized, None, 0.98):
        candidate_counts[np.ix_(rows, columns)] += mask
    true_pairs = np.triu(similarities >= 0.98, 1)
    assert (
        quantized.codes.dtype == np.int8
        and true_pairs.any()
        and (candidate_counts[true_pairs] == 1).all()
    )
    assert (
        not np.tril(candidate_counts).any()
        and similarities[candidate_counts > 0].min() > 0.98 - 5 * quantized.errors.max()
    )

    without_bounds = quantized._replace(errors=np.zeros(1200, np.float32))
    n_recalled = sum(
        (mask & true_pairs[np.ix_(*indices)]).sum()
        for *indices, mask in iter_candidate_pairs(without_bounds, None, 0.98)
    )
    assert n_recalled < true_pairs.sum()


@pytest.mark.parametrize(
    "block_bytes", [2**21, 2**13], ids=["a tile per label", "many tiles"]
)
def test_link_counts_and_components_match_brute_force(spark, block_bytes):
    vectors = make_near_threshold_vectors(1500, 32)
    rng = np.random.default_rng(2)
    vectors[:200] = vectors[rng.integers(200, 220, 200)]
    ids = rng.permutation(1500) - 700
    labels = rng.integers(2, size=1500)
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = values(
            group_similar_embeddings(
                table(spark, rows, VECTOR_SCHEMA),
                CosineDedupConfig(block_bytes=block_bytes),
            ),
            COLUMNS,
        )
    assert actual == reference_dedup(rows)


def test_grouping_is_transitive_and_threshold_is_inclusive(spark):
    chain_rows = [
        (step * 7 % 20, [math.cos(0.15 * step), math.sin(0.15 * step)], 1)
        for step in range(20)
    ]
    boundary_rows = [
        (30, [1, 0, 0, 0], 1),
        (31, [49, 9, 3, 3], 1),
        (32, [49, -9, -3, -3.000001], 1),
    ]
    actual = values(
        group_similar_embeddings(
            table(spark, chain_rows + boundary_rows, VECTOR_SCHEMA),
            CosineDedupConfig(block_bytes=64),
        ),
        COLUMNS,
    )
    assert actual == [
        *reference_dedup(chain_rows),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
    ]
    assert {component for _, _, component, _ in actual[:20]} == {0}


def test_counts_links_in_dense_cluster_without_materializing_all_pairs(spark):
    near_duplicates = 1 + np.random.default_rng(3).normal(0, 0.001, (3000, 16))
    embeddings_df = table(
        spark,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(near_duplicates.tolist())],
        VECTOR_SCHEMA,
    )
    with patch.object(
        embedding_dedup,
        "connected_components",
        wraps=embedding_dedup.connected_components,
    ) as components_spy:
        result_df = group_similar_embeddings(
            embeddings_df, CosineDedupConfig(block_bytes=2**15)
        )
    assert set(values(result_df, "n_links component_id")) == {(2999, 0)}
    assert components_spy.call_args.args[0].count() <= 4 * 3000


def test_returns_one_result_per_edge_case_row(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    singleton_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (20, [1, 0], None),
        (21, [1, 0], None),
        (22, [1, 0], 2),
        (23, [1, 0, 0], 1),
        (24, [-1, 0], 1),
    ]
    duplicate_rows = [
        (-(2**63), [1e300, 0], 1),
        (30, [1, -0.0], 1),
        (30, [1, 0], 1),
        (2**63 - 1, [1e-320, 0], 1),
    ]
    high_dim_rows = [(40, [1.0] * 50_000, 1), (41, [2.0] * 50_000, 1)]
    embeddings_df = with_conflicting_columns(
        table(
            spark,
            [*singleton_rows, *duplicate_rows, *high_dim_rows, (None, [1, 0], 1)],
            VECTOR_SCHEMA,
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows] + [
        (vec_id, 3, -(2**63), vec_id < 0) for vec_id, _, _ in duplicate_rows
    ]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    assert values(group_similar_embeddings(embeddings_df), COLUMNS) == [
        (None, 0, None, True),
        *sorted(expected),
    ]
    assert group_similar_embeddings(table(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_data):
    rows = [
        tuple(row.values())
        for row in read_sample_rows(sample_data / "sf0.1", "embeddings")
    ]
    actual = values(embedding_duplicates(spark, str(sample_data / "sf0.1")), COLUMNS)
    assert actual == reference_dedup(rows)
