"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction that matches the unit vectors whose inner product with it exceeds a
threshold. The directions are all concatenations of one random codeword per block of a rotated
space, so an inner product with a direction is a sum over blocks. Sorting each block's few inner
products is then enough to list a vector's matching filters without scanning billions of others.
"""

import math
from typing import NamedTuple

import numpy as np

_MAX_CODEWORDS = 2048
_TRIAL_PAIRS = 600
_LIST_SIZES = (4, 6, 8, 11, 15, 20, 26, 34, 45, 60, 80, 110, 150, 200)


class CapFilters(NamedTuple):
    """Per-block codewords, the inner product threshold, and the minimum filter count per vector."""

    codewords: np.ndarray
    height: float
    least: int


def design_filters(
    dimension: int, cap_fraction: float, cosine: float, recall: float, seed: int
) -> CapFilters:
    """Find the smallest code that meets the target recall on simulated pairs at the given cosine.

    The code is random, so the estimate holds for any data, and more similar pairs get higher recall.

    Args:
        cap_fraction: Fraction of the sphere covered by one cap. Caps are widened if they would too
            rarely contain both vectors of a pair, as happens in low dimensions.
    """
    rng = np.random.default_rng([seed, dimension])
    vectors, noise = normalize_rows(rng.normal(size=(2, _TRIAL_PAIRS, dimension)))
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    neighbors = normalize_rows(cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal)

    def try_build_filters(min_filters: int, fraction: float) -> CapFilters | None:
        codewords = _build_product_code(rng, dimension, min_filters / fraction)
        threshold = np.quantile(
            _top_k_filters(vectors, codewords, min_filters)[1][:, -1], 0.75
        )
        filters = CapFilters(codewords, threshold, min_filters)
        decoded_pairs = zip(
            list_decode(vectors, filters), list_decode(neighbors, filters)
        )
        estimated_recall = np.mean(
            [not set(a.tolist()).isdisjoint(b.tolist()) for a, b in decoded_pairs]
        )
        return filters if estimated_recall >= recall else None

    # The loop terminates because a cap covering the whole sphere contains every pair.
    while not (fallback := try_build_filters(_LIST_SIZES[-1], cap_fraction)):
        cap_fraction = min(3 * cap_fraction, 1)
    return next(
        filter(
            None, (try_build_filters(size, cap_fraction) for size in _LIST_SIZES[:-1])
        ),
        fallback,
    )


def list_decode(vectors: np.ndarray, filters: CapFilters) -> list[np.ndarray]:
    """Return the IDs of all filters matching each unit vector, by descending inner product.

    A vector with too few matches is also assigned its nearest filters, up to `filters.least`.
    """
    codewords, threshold, min_filters = filters
    matches = [None] * len(vectors)
    pending = np.arange(len(vectors))
    k = 2 * min_filters
    while len(pending):
        filter_ids, scores = _top_k_filters(vectors[pending], codewords, k)
        match_counts = np.maximum((scores >= threshold).sum(axis=1), min_filters)
        for row, top_ids, count in zip(pending, filter_ids, match_counts):
            matches[row] = top_ids[:count]
        pending, k = pending[match_counts == k], 2 * k
    return matches


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite vectors in double precision without overflow; zero vectors stay zero."""
    max_abs = np.abs(vectors).max(axis=-1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=-1, keepdims=True), 1)


def _build_product_code(
    rng: np.random.Generator, dimension: int, size: float
) -> np.ndarray:
    """Generate per-block codewords for at least `size` directions, rotated into the input space."""
    num_blocks = max(2, math.ceil(math.log(size, _MAX_CODEWORDS)))
    block_dim = max(2, math.ceil(dimension / num_blocks))
    rotation = np.linalg.qr(rng.normal(size=(num_blocks * block_dim, dimension)))[0]
    subcodes = normalize_rows(
        rng.normal(size=(num_blocks, math.ceil(size ** (1 / num_blocks)), block_dim))
    )
    return (
        subcodes
        @ rotation.reshape(num_blocks, block_dim, dimension)
        / math.sqrt(num_blocks)
    )


def _top_k_filters(
    vectors: np.ndarray, codewords: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and inner products of each vector's exact top `k` filters, highest first."""
    rows = np.arange(len(vectors))[:, None]
    filter_ids, scores = np.zeros((len(vectors), 1), np.int64), np.zeros(
        (len(vectors), 1)
    )
    for block in codewords:
        block_scores = vectors @ block.T
        top_codewords = np.argsort(-block_scores, axis=1)[:, :k]
        # Prune pairs: the i-th best partial sum with the j-th best codeword ranks below i * j - 1 others.
        ranks = (
            np.arange(1, ranked.shape[1] + 1) for ranked in (scores, top_codewords)
        )
        prefix_idx, codeword_idx = np.nonzero(np.outer(*ranks) <= k)
        candidate_scores = (
            scores[:, prefix_idx] + block_scores[rows, top_codewords[:, codeword_idx]]
        )
        top_k = np.argsort(-candidate_scores, axis=1)[:, :k]
        filter_ids = (
            filter_ids[rows, prefix_idx[top_k]] * len(block)
            + top_codewords[rows, codeword_idx[top_k]]
        )
        scores = candidate_scores[rows, top_k]
    return filter_ids, scores
