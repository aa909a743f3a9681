"""Wavelet matrix: a sequence stored as bit planes that support access, count and locate queries.

Plane ``k`` holds bit ``k`` of every symbol's code, most significant bit first. Between planes, the
symbols are stably sorted by the bit just stored, so ``rank`` maps a position in one plane to the
same symbol's position in the next, and ``select`` inverts that mapping.
"""

from collections.abc import Iterator

import numpy as np

from fieldlore.sources.tasks import pickle_module_by_value

# One cumulative popcount is stored per block, adding 12.5% memory overhead to each plane.
BLOCK_BITS = 512

_CHUNK_SIZE = 65_536
_WORD_OFFSETS = np.arange(0, BLOCK_BITS, 64)


def low_bit_mask(n_bits: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with the lowest ``n_bits`` bits set, clamping ``n_bits`` to [0, 64]."""
    return (np.uint64(1) << np.clip(n_bits, 0, 64).astype(np.uint64)) - np.uint64(1)


class BitPlane:
    """A packed bit vector with constant-time rank and logarithmic-time select."""

    def __init__(self, packed: np.ndarray, size: int):
        self.blocks = packed.view("<u8").reshape(-1, len(_WORD_OFFSETS))
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = size - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        masked_words = self.blocks[block] & low_bit_mask(
            offset[:, None] - _WORD_OFFSETS
        )
        return self._ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * BLOCK_BITS - block_ranks
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        counts = np.bitwise_count(words).astype(np.int16)
        remaining = (ranks - block_ranks[block])[:, None] - (
            counts.cumsum(axis=1) - counts
        )
        rows = np.arange(len(block))
        word_index = (remaining >= 0).sum(axis=1) - 1
        word = words[rows, word_index]
        remaining = remaining[rows, word_index]
        offset = np.zeros_like(block)
        for step in (32, 16, 8, 4, 2, 1):
            offset += step * (
                np.bitwise_count(word & low_bit_mask(offset + step)) <= remaining
            )
        return block * BLOCK_BITS + word_index * 64 + offset

    def down(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next plane, given each symbol's bit in this plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


def _stable_partition_by_bit(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a stable partition as cache-sized (source chunk, indices in chunk, target slice)."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            (indices,) = mask.nonzero()
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)


def _lookup_in_chunks(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Compute ``table[keys]`` in chunks to avoid upcasting all keys at once."""
    values = np.empty(len(keys), table.dtype)
    for start in range(0, len(keys), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        table.take(keys[chunk], out=values[chunk], mode="clip")
    return values


class WaveletMatrix:
    """A sequence of ``size`` symbols, each encoded as its index in the sorted ``alphabet``.

    ``packed`` has a row of bytes per plane. Only symbols that occur get a code, which saves planes.
    """

    def __init__(self, size: int, alphabet: np.ndarray, packed: np.ndarray):
        self.size, self.alphabet = size, alphabet
        self.packed = packed.reshape(-1, self._plane_bytes(size))
        self._planes = [BitPlane(row, size) for row in self.packed]

    @staticmethod
    def _plane_bytes(size: int) -> int:
        return (size // BLOCK_BITS + 1) * BLOCK_BITS // 8

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty sequence of small unsigned integers."""
        is_present = np.zeros(symbols.max() + 1, bool)
        for start in range(0, len(symbols), _CHUNK_SIZE):
            is_present[symbols[start : start + _CHUNK_SIZE].astype(np.intp)] = True
        alphabet = np.flatnonzero(is_present).astype("<u4")
        code_by_symbol = (np.cumsum(is_present) - 1).astype(
            np.min_scalar_type(len(alphabet))
        )
        codes = _lookup_in_chunks(code_by_symbol, symbols)
        buffer = np.empty_like(codes)
        bits = np.empty(len(codes), bool)
        depth = max(1, (len(alphabet) - 1).bit_length())
        packed = np.zeros((depth, cls._plane_bytes(len(symbols))), np.uint8)
        for row, shift in zip(packed, reversed(range(depth))):
            np.not_equal(np.bitwise_and(codes, 1 << shift, out=buffer), 0, out=bits)
            row[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            for chunk, indices, target in _stable_partition_by_bit(bits):
                codes[chunk].take(indices, out=buffer[target], mode="clip")
            codes, buffer = buffer, codes
        return cls(len(symbols), alphabet, packed)

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        buffer = np.empty_like(codes)
        for shift, (row, plane) in enumerate(
            zip(self.packed[::-1], self._planes[::-1])
        ):
            codes[plane.zeros :] |= 1 << shift
            bits = np.unpackbits(row, count=self.size, bitorder="little").view(bool)
            for chunk, indices, target in _stable_partition_by_bit(bits):
                buffer[chunk][indices] = codes[target]
            codes, buffer = buffer, codes
        return _lookup_in_chunks(self.alphabet, codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at ``positions`` without decoding the rest of the sequence."""
        codes = np.zeros_like(positions)
        for plane in self._planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.down(positions, bits)
        return self.alphabet[codes]

    def _path(self, symbol: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.searchsorted(self.alphabet, symbol))
        depth = len(self._planes)
        return [
            (plane, bool(code >> depth - 1 - k & 1))
            for k, plane in enumerate(self._planes)
        ]

    def _sorted_range(self, symbol: int) -> np.ndarray:
        """Return the contiguous [start, end) range that ``symbol`` occupies after the last sort."""
        bounds = np.array([0, self.size if symbol in self.alphabet else 0])
        for plane, bit in self._path(symbol):
            bounds = plane.down(bounds, bit)
        return bounds

    def count(self, symbol: int) -> int:
        """Return the number of occurrences of ``symbol``."""
        start, end = self._sorted_range(symbol)
        return int(end - start)

    def locate(self, symbol: int) -> np.ndarray:
        """Return the positions of ``symbol`` in ascending order."""
        positions = np.arange(*self._sorted_range(symbol))
        for plane, bit in reversed(self._path(symbol)):
            positions = plane.select(bit, positions - plane.zeros if bit else positions)
        return positions


pickle_module_by_value(__name__)
