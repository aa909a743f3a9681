"""Bit-sliced Hamming distance search, comparing a fingerprint with 64 others per machine word."""

import numpy as np

from fieldlore.llm.wavelet import low_bit_mask
from fieldlore.sources.tasks import pickle_module_by_value

# Interval, in bit planes, for pruning blocks whose 64 distances all exceed the radius.
PLANES_PER_CHECK = 8


def _planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``j`` of ``[plane, block]`` is from index ``64 * block + j``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_distance(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    For each query and block of 64 candidates, the distances are stored in bit-sliced counters,
    one word per counter bit. A carry-save adder accumulates two planes at a time. The counters
    are biased so that a carry out of the most significant bit means the radius is exceeded.
    """
    planes = _planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_block = (indices + 1) // 64
    n_blocks = np.where(indices + 1 < ends, (ends - 1) // 64 - first_block + 1, 0)
    query = np.repeat(indices, n_blocks)
    block = np.repeat(first_block + n_blocks - n_blocks.cumsum(), n_blocks) + np.arange(
        len(query)
    )
    active = low_bit_mask(ends[query] - 64 * block) & ~low_bit_mask(
        query + 1 - 64 * block
    )

    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [active * (bias >> bit & 1) for bit in range(counter_bits)]
    for plane in range(0, 64, 2):
        query_bits = fingerprints[query]
        diff_a, diff_b = (
            planes[p][block] ^ -(query_bits >> p & 1) for p in (plane, plane + 1)
        )
        partial_sum = counters[0] ^ diff_a
        counters[0], carry = partial_sum ^ diff_b, (counters[0] & diff_a) | (
            partial_sum & diff_b
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        active &= ~carry
        if (plane + 2) % PLANES_PER_CHECK == 0:
            active_idx = np.flatnonzero(active)
            query, block, active, *counters = (
                x[active_idx] for x in (query, block, active, *counters)
            )

    row, lane = np.nonzero(
        np.unpackbits(active.view(np.uint8), bitorder="little").reshape(-1, 64)
    )
    return query[row], 64 * block[row] + lane


pickle_module_by_value(__name__)
