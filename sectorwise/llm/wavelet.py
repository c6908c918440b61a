"""A wavelet matrix (Claude and Navarro, SPIRE 2012): a sequence stored as one bit plane per symbol bit.

Each plane holds one bit of every symbol, most significant bit first. Symbols are stably partitioned between planes,
zeros first, so equal symbols end up contiguous. Rank and select map positions between adjacent planes.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from sectorwise.llm.chunks import sizes_to_offsets

BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


def plane_bytes(size: int) -> int:
    """Return the byte length of a ``size``-bit plane, padded to whole blocks that also cover position ``size``."""
    return (size // BLOCK_BITS + 1) * BLOCK_BITS // 8


class BitPlane:
    """A packed bit vector with a rank directory that stores the number of set bits before each block."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        self._blocks = packed.view("<u8").reshape(-1, len(_WORD_STARTS))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        masked_words = (
            self._blocks[block]
            & _LOW_BIT_MASKS[np.clip(offset[:, None] - _WORD_STARTS, 0, 64)]
        )
        ones = self._ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        positions = (block_ranks.searchsorted(ranks, "right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def down(self, bit, positions: np.ndarray) -> np.ndarray:
        """Map the positions of symbols that have ``bit`` in this plane to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A sequence of ``size`` unsigned integers below ``2 ** len(planes)``."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        self.planes = [
            BitPlane(row, size) for row in packed.reshape(-1, plane_bytes(size))
        ]

    @classmethod
    def of(cls, symbols: np.ndarray) -> WaveletMatrix:
        depth = max(int(symbols.max(initial=0)).bit_length(), 1)
        packed = np.zeros((depth, plane_bytes(len(symbols))), np.uint8)
        for plane, shift in zip(packed, reversed(range(depth))):
            bits = symbols & (1 << shift) != 0
            plane[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(packed, len(symbols))

    def decode(self) -> np.ndarray:
        """Decode the full sequence by reversing the partitions bottom-up, which is much faster than random access."""
        symbols = np.zeros(self.size, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            partitioned = symbols
            symbols = np.empty_like(symbols)
            symbols[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            symbols[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return symbols

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            symbols = symbols << 1 | bits
            positions = plane.down(bits, positions)
        return symbols

    def count(self, symbol: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``symbol`` in the range ``[start, stop)``."""
        return len(self._run(symbol, start, self.size if stop is None else stop))

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return the positions of ``symbol`` in ascending order."""
        symbol_range = self._run(symbol, 0, self.size)
        positions = np.arange(symbol_range.start, symbol_range.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = symbol >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _run(self, symbol: int, start: int, stop: int) -> range:
        """Return the range that occurrences of ``symbol`` in ``[start, stop)`` occupy after the last partition."""
        if symbol >> len(self.planes):
            return range(0)
        bounds = np.array([start, stop])
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            bounds = plane.down(symbol >> shift & 1, bounds)
        return range(*bounds)
