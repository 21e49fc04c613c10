"""Int8 vector quantization with an upper bound on cosine similarity.

A unit vector ``u`` is stored as ``u' = scale * codes`` along with its quantization error ``e``, the norm of ``u - u'``.
Since ``u.v - u'.v' = (u - u').v + u'.(v - v')``, the Cauchy-Schwarz inequality gives ``u.v <= u'.v' + e + (1 + e) * f``
for a vector ``v`` with error ``f``. A pair whose bound is below the threshold can therefore be pruned safely.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_CODE = 127
# Well above the rounding error in the scales and in the bound, which is computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_STRIP_SIZE = 512


class QuantizedVectors(NamedTuple):
    """One row of int8 ``codes`` per vector, with its scale and quantization error."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def strips(self, offset: int = 0) -> Iterator[tuple[int, QuantizedVectors]]:
        """Yield (start row, strip of vectors), with codes cast to a float type that BLAS multiplies exactly."""
        exact_dtype = (
            np.float32 if self.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
        )
        for start in range(offset, len(self.codes), _STRIP_SIZE):
            rows = slice(start, start + _STRIP_SIZE)
            yield start, QuantizedVectors(
                self.codes[rows].astype(exact_dtype),
                self.scales[rows],
                self.errors[rows],
            )


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def quantize(vectors: np.ndarray) -> QuantizedVectors:
    """Normalize vectors to unit length and quantize them to int8. The vectors must be finite and nonzero."""
    unit_vectors = rescale(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_CODE).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scales)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1)
    return QuantizedVectors(
        codes.astype(np.int8), scales[:, 0], errors.astype(np.float32)
    )


def iter_candidate_pairs(
    left: QuantizedVectors, right: QuantizedVectors | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pairs whose cosine similarity may reach ``threshold``, as (left indices, right indices, 2D pair mask).

    If ``right`` is None, ``left`` is compared with itself and each pair is yielded once.
    """
    cutoff = 1 + threshold - _ROUNDING_TOLERANCE
    for left_start, left_strip in left.strips():
        for right_start, right_strip in (
            left.strips(left_start) if right is None else right.strips()
        ):
            products = left_strip.codes @ right_strip.codes.T
            products *= right_strip.scales
            if right is None and left_start == right_start:
                products[np.tri(len(products), dtype=bool)] = -np.inf
            # Most rows can be pruned using only their maximum dot product.
            row_bounds = products.max(axis=1) * left_strip.scales + (
                1 + left_strip.errors
            ) * (1 + right_strip.errors.max())
            rows = np.flatnonzero(row_bounds >= cutoff)
            error_terms = np.outer(1 + left_strip.errors[rows], 1 + right_strip.errors)
            is_candidate = (
                products[rows] * left_strip.scales[rows, None] + error_terms >= cutoff
            )
            if is_candidate.any():
                row_mask = is_candidate.any(axis=1)
                column_mask = is_candidate.any(axis=0)
                yield left_start + rows[row_mask], right_start + np.flatnonzero(
                    column_mask
                ), is_candidate[row_mask][:, column_mask]
