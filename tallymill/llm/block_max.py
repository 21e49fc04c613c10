"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are split into blocks, and each term's posting list into one run per block, which stores its maximum
weight. A query sums these maxima into an upper bound per block, scans the blocks in descending order of bound, and
terminates early once no remaining block can contain a better neighbor.

Queries are full texts, so nearly all of them contain the most frequent terms, whose maxima would not prune any block.
These few posting lists are stored densely and scored for a batch of queries at once. Each block's upper bound then
starts from its highest partial score over those terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np

from tallymill.llm.batches import lengths_to_offsets, ranges

Query = tuple[np.ndarray, np.ndarray]
"""Distinct terms and their positive weights."""

_COMMON_TERM_FRACTION = 1 / 24
_QUERY_BATCH_SIZE = 128
# Round dot products before comparing them, so floating-point summation order does not affect tie-breaking.
_ROUNDING_DIGITS = 12


class BlockMaxIndex:
    """An inverted index of vectors with positive weights, built from one (vector id, term, weight) entry per posting."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 64,
    ):
        # Cluster vectors into blocks by the term that dominates their dot products, to keep the upper bounds tight.
        impact_order = np.lexsort(
            (-weights * np.bincount(terms, weights)[terms], vector_ids)
        )
        unique_ids, top_postings, dense_ids = np.unique(
            vector_ids[impact_order], return_index=True, return_inverse=True
        )
        terms = terms[impact_order]
        weights = weights[impact_order]
        vector_order = np.lexsort((weights[top_postings], terms[top_postings]))
        slots = np.argsort(vector_order)[dense_ids]
        self._vector_in_slot = unique_ids[vector_order]
        self._block_size = block_size
        self.n_blocks = -(-len(unique_ids) // block_size)

        # Row 0 of the dense matrix is all zeros and is shared by every term that is not common.
        is_common = np.append(
            np.bincount(terms)
            >= max(_COMMON_TERM_FRACTION * len(unique_ids), block_size),
            False,
        )
        self._row_of_term = np.cumsum(is_common) * is_common
        common_mask = is_common[terms]
        self._dense = np.zeros((is_common.sum() + 1, self.n_blocks * block_size))
        self._dense[self._row_of_term[terms[common_mask]], slots[common_mask]] = (
            weights[common_mask]
        )

        posting_order = np.flatnonzero(~common_mask)[
            np.lexsort((slots[~common_mask], terms[~common_mask]))
        ]
        self._slots = slots[posting_order]
        self._weights = weights[posting_order]
        run_keys = (
            terms[posting_order].astype(np.int64) * self.n_blocks
            + self._slots // block_size
        )
        run_keys, *run_extents = np.unique(
            run_keys, return_index=True, return_counts=True
        )
        run_terms, blocks = np.divmod(run_keys, max(self.n_blocks, 1))
        self._runs = np.column_stack([blocks, *run_extents]).astype(np.int32)
        self._run_maxima = np.maximum.reduceat(self._weights, run_extents[0])
        self._first_run = lengths_to_offsets(np.bincount(run_terms))

    def nearest(
        self, queries: Iterable[Query], k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """For each query, yield the top ``k`` vector ids, their dot products and the number of blocks scanned.

        Only vectors with a positive dot product are returned. Ties are broken by ascending vector id.
        """
        for query_batch in batched(queries, _QUERY_BATCH_SIZE):
            common_weights = np.zeros((len(query_batch), len(self._dense)))
            for row, (terms, weights) in zip(common_weights, query_batch):
                row[self._row_of_term.take(terms, mode="clip")] = weights
            for scores, (terms, weights) in zip(
                common_weights @ self._dense, query_batch
            ):
                yield self._search(scores, terms, weights, k)

    def _search(
        self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Add the remaining terms to the common-term ``scores``, skipping blocks that cannot reach the top ``k``."""
        first_runs = self._first_run.take(terms, mode="clip")
        n_runs = self._first_run.take(terms + 1, mode="clip") - first_runs
        run_ids = ranges(first_runs, n_runs)
        query_weights = weights.repeat(n_runs)
        blocks, starts, lengths = self._runs.take(run_ids, axis=0).T
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima.take(run_ids), self.n_blocks
        )
        upper_bounds = upper_bounds + scores.reshape(-1, self._block_size).max(axis=1)
        run_block_ranks = (-upper_bounds).argsort().argsort().take(blocks)

        n_scanned = 0
        n_candidates = np.count_nonzero(upper_bounds)
        threshold = 0.0
        while n_scanned < n_candidates:
            scan_end = min(8 * n_scanned + 4, n_candidates)
            (runs_to_scan,) = (
                (run_block_ranks >= n_scanned) & (run_block_ranks < scan_end)
            ).nonzero()
            postings = ranges(starts[runs_to_scan], lengths[runs_to_scan])
            contributions = query_weights[runs_to_scan].repeat(
                lengths[runs_to_scan]
            ) * self._weights.take(postings)
            scores += np.bincount(
                self._slots.take(postings), contributions, len(scores)
            )
            if len(scores) >= k:
                threshold = max(
                    np.partition(scores, -k)[-k] - 10.0**-_ROUNDING_DIGITS, 0
                )
            n_scanned = scan_end
            n_candidates = np.count_nonzero(upper_bounds > threshold)
        (slots,) = (scores > threshold).nonzero()
        vector_ids = self._vector_in_slot[slots]
        dot_products = scores[slots].round(_ROUNDING_DIGITS)
        top_k = np.lexsort((vector_ids, -dot_products))[:k]
        return vector_ids[top_k], dot_products[top_k], n_scanned
