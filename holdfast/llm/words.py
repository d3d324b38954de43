"""Vectorised 64-bit hashing of words and word n-grams for batches of texts.

Words are delimited by ASCII whitespace. Words and n-grams are compared by hash; the collision
probability for any two distinct values is 1 in 2**64.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each offset from 0 through ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans in eight-byte chunks."""
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    span_ids = np.repeat(np.arange(len(starts)), chunk_counts)
    offsets = (np.arange(len(span_ids)) - first_chunk[span_ids]) << 3
    remaining = lengths[span_ids] - offsets
    chunks = (
        sliding_uint64(data)[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        first_chunk,
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + n_windows]
    return windows


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), dtype=bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def factorise_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique signed hashes and each input hash's index into them.

    Original indices are packed into the hashes' low bits so that a plain sort can be used, which is
    several times faster than ``argsort``. Hashes that differ only in those bits are re-sorted
    afterwards.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = hashes & ~index_mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= index_mask
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order.take(permutation)
        sorted_hashes = sorted_hashes.take(permutation)
    is_first = np.ones(len(sorted_hashes), dtype=bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = np.cumsum(is_first) - 1
    return sorted_hashes.compress(is_first), inverse_indices


class HashedWords:
    """Word ``hashes`` for a batch of texts, with ``offsets`` marking where each text starts."""

    def __init__(self, texts: list[bytes], lower: bool = False) -> None:
        data = b" ".join([b"", *texts, b""])
        data = data.lower() if lower else data
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        self.hashes = span_hashes(data, starts, ends - starts)
        self.offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> list[np.ndarray]:
        """Return each text's ``width``-word n-gram hashes in order; empty for shorter texts."""
        hashes = window_hashes(self.hashes, width)
        bounds = pairwise(self.offsets.tolist())
        return [hashes[start : max(stop - width + 1, start)] for start, stop in bounds]
