"""Exact integer inner products using lookup tables (the Method of Four Russians).

A vector of b-bit integers is stored as b bit planes in two's complement. Each byte of a plane holds
one bit from each of eight adjacent components, so it acts as a bitmask over them. For each group of
eight, an anchor has a lookup table with the sums of all 256 subsets of its own components. Looking
up a plane's bytes gives that plane's inner product with the anchor. Shifting and adding across
planes then gives the full inner product without any multiplication.
"""

from collections.abc import Sequence

import numpy as np

GROUP_SIZE = 8

# Sized so that one batch's scores against a few dozen anchors fit in the CPU cache.
_ROW_BATCH_SIZE = 1_024

# Keeps sums within 64 bits, with headroom for the left shift before the last plane is added.
_OVERFLOW_LIMIT = 2**62


def pack_planes(vector: np.ndarray) -> bytes:
    """Encode an integer vector as a plane-count byte followed by its bit planes, sign plane first."""
    num_planes = (
        1 + int(np.where(vector < 0, ~vector, vector).max(initial=0)).bit_length()
    )
    planes = vector >> np.arange(num_planes - 1, -1, -1)[:, None] & 1
    return (
        bytes([num_planes]) + np.packbits(planes, axis=1, bitorder="little").tobytes()
    )


def unpack_planes(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_planes`, zero-padded to a multiple of `GROUP_SIZE`."""
    sign, *planes = np.unpackbits(
        _stack_planes([packed])[..., 0], axis=1, bitorder="little"
    )
    vector = -sign.astype(np.int64)
    for plane in planes:
        vector = 2 * vector + plane
    return vector


def subset_sums(anchors: Sequence[np.ndarray]) -> np.ndarray:
    """Build `tables[g, mask, a]`, the sum of anchor `a`'s components in group `g` selected by `mask`."""
    num_groups = -(-max(map(len, anchors)) // GROUP_SIZE)
    components = np.zeros((num_groups * GROUP_SIZE, len(anchors)), np.int64)
    for column, anchor in zip(components.T, anchors, strict=True):
        column[: len(anchor)] = anchor
    tables = np.zeros((num_groups, 2**GROUP_SIZE, len(anchors)), np.int64)
    for bit in range(GROUP_SIZE):
        tables[:, 2**bit : 2 ** (bit + 1)] = (
            tables[:, : 2**bit] + components[bit::GROUP_SIZE, None]
        )
    return tables


class PackedRows:
    """Packed vectors grouped by bit width and length, so large vectors do not slow down the rest."""

    def __init__(self, packed: Sequence[bytes]) -> None:
        indices_by_shape: dict[tuple[int, int], list[int]] = {}
        for i, vector in enumerate(packed):
            indices_by_shape.setdefault((vector[0], len(vector)), []).append(i)
        self._count = len(packed)
        self._shapes = [
            (np.array(indices), _stack_planes([packed[i] for i in indices]))
            for indices in indices_by_shape.values()
        ]

    def scores(self, anchors: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the inner product of each anchor with every row, zero-padding shorter vectors.

        Raises:
            OverflowError: If components are so large that a score might not fit in 64 bits.
        """
        tables = subset_sums(anchors)
        max_l1_norm = max(np.abs(anchor, dtype=float).sum() for anchor in anchors)
        scores = np.empty((len(anchors), self._count), np.int64)
        for indices, planes in self._shapes:
            if (score_bound := max_l1_norm * 2 ** len(planes)) >= _OVERFLOW_LIMIT:
                raise OverflowError(
                    "vector components are too large for exact 64-bit scores"
                )
            lookup_tables = tables.astype(np.int32) if score_bound < 2**31 else tables
            for start in range(0, len(indices), _ROW_BATCH_SIZE):
                batch = slice(start, start + _ROW_BATCH_SIZE)
                scores[:, indices[batch]] = _shift_and_add(
                    lookup_tables, planes[..., batch]
                ).T
        return scores


def _shift_and_add(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Accumulate per-plane scores with Horner's rule, negating the first (sign) plane."""
    scores = np.zeros((planes.shape[-1], tables.shape[-1]), tables.dtype)
    for plane_index, plane in enumerate(planes):
        scores <<= 1
        for table, masks in zip(tables, plane):
            scores += table.take(masks, axis=0)
        if plane_index == 0:
            np.negative(scores, out=scores)
    return scores


def _stack_planes(packed: Sequence[bytes]) -> np.ndarray:
    """Stack packed vectors of the same shape into a byte array indexed by (plane, group, vector)."""
    num_planes = packed[0][0]
    num_bytes = len(packed[0])
    rows = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), num_bytes)
    return np.ascontiguousarray(rows[:, 1:].T).reshape(
        num_planes, (num_bytes - 1) // num_planes, len(packed)
    )
