"""A double-array trie (Aoe, 1989) over integer symbols, with vectorized construction and traversal.

State ``s`` has a child for label ``c`` at ``base[s] + c`` if ``check[base[s] + c] == s``. A vocabulary has too many
symbols for a state's children to pack densely, so each symbol is encoded as a fixed number of hexadecimal digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import lengths_to_offsets

DEAD, ROOT = 0, 1
NONE = -1
_DIGIT_BITS = 4
_RADIX = 2**_DIGIT_BITS


class DoubleArrayTrie(NamedTuple):
    """A double-array trie. ``accepts`` maps each state to the index of the key that ends there, or ``NONE``."""

    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray
    n_digits: int

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol. The result is ``DEAD`` if there is no transition or the symbol is ``NONE``."""
        states = states * (symbols != NONE)
        for digits in _split_digits(symbols, self.n_digits):
            targets = self.base.take(states) + digits
            states = targets * (self.check.take(targets) == states)
        return states


def build_trie(keys: np.ndarray) -> DoubleArrayTrie:
    """Build a trie from a matrix with one distinct key per row. Shorter keys are padded with ``NONE``.

    The trie uses at most 16 slots per key for branching states, and one slot per digit for the remaining states.
    """
    n_digits = max(-(-int(keys.max(initial=0)).bit_length() // _DIGIT_BITS), 1)
    key_nodes = np.zeros(len(keys), np.int64)
    edges_by_level = []
    n_nodes = 1
    for symbols in keys.T:
        active_keys = np.flatnonzero(symbols != NONE)
        for digits in _split_digits(symbols[active_keys], n_digits):
            edges, edge_indices = np.unique(
                key_nodes[active_keys] * _RADIX + digits, return_inverse=True
            )
            key_nodes[active_keys] = n_nodes + edge_indices
            edges_by_level.append(edges)
            n_nodes += len(edges)
    parents, labels = np.divmod(np.concatenate(edges_by_level), _RADIX)

    bases = _assign_bases(parents, labels)
    slots = np.concatenate([[ROOT], bases[parents] + labels])
    base, check, accepts = (
        np.full(slots.max() + _RADIX, fill_value, np.int32)
        for fill_value in (0, NONE, NONE)
    )
    base[slots], check[slots[1:]], accepts[slots[key_nodes]] = (
        bases,
        slots[parents],
        np.arange(len(keys)),
    )
    return DoubleArrayTrie(base, check, accepts, n_digits)


def _split_digits(symbols: np.ndarray, n_digits: int) -> Iterator[np.ndarray]:
    return (
        (symbols >> (position * _DIGIT_BITS)) & (_RADIX - 1)
        for position in reversed(range(n_digits))
    )


def _assign_bases(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign each node a base offset so that no two edges share a slot. The edges must be sorted.

    Branching nodes are laid out contiguously, and single-child nodes fill the gaps. The first ``_RADIX`` slots hold no
    edges, so a base of 0 has no transitions.
    """
    internal_nodes, first_edges, n_children = np.unique(
        parents, return_index=True, return_counts=True
    )
    min_labels = labels[first_edges]
    max_labels = labels[first_edges + n_children - 1]
    is_branching = n_children > 1
    starts = _RADIX + lengths_to_offsets((max_labels - min_labels + 1)[is_branching])
    n_single = np.count_nonzero(~is_branching)

    bases = np.zeros(len(parents) + 1, np.int64)
    bases[internal_nodes[is_branching]] = starts[:-1] - min_labels[is_branching]
    is_free = np.arange(starts[-1] + n_single) >= _RADIX
    is_free[(bases[parents] + labels)[np.repeat(is_branching, n_children)]] = False
    bases[internal_nodes[~is_branching]] = (
        np.flatnonzero(is_free)[:n_single] - min_labels[~is_branching]
    )
    return bases
