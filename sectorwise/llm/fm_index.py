"""A word-level FM-index (Ferragina and Manzini, FOCS 2000) over the short texts of one shard.

The texts are not stored. Their Burrows-Wheeler transform is held in a wavelet tree that uses less than one bit per
symbol above their entropy. Matching statistics follow Ohlebusch, Gog and Kügel (SPIRE 2010): run a backward search,
and fall back to the parent suffix interval when a match cannot be extended. The search is vectorized across patterns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sectorwise.llm.chunks import sizes_to_offsets, offsets_to_segment_ids

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class _RankBitVector:
    """A packed bit vector that answers rank queries from the cumulative popcount before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )

    def rank(self, bit: np.ndarray, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        ones = self._ones_before[word_indices] + np.bitwise_count(
            self.words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )
        return np.where(bit, ones, positions - ones)


class _WaveletLevel(NamedTuple):
    """The concatenated nodes at one depth. A rank in ``bits`` plus a child's shift gives a position in that child."""

    first_symbol: int
    bits: _RankBitVector
    bits_below: int
    first_child: int
    shifts: np.ndarray


class WaveletTree:
    """A wavelet tree over symbols numbered by descending frequency, with codes of about -log2(probability) bits.

    This numbering keeps the leaves in symbol order, with shallower leaves to the left of deeper ones.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        code_lengths = np.frexp((len(symbols) - 1) // counts)[1].astype(np.int64)
        self._starts = sizes_to_offsets(counts)
        self._codes = sizes_to_offsets(1 << (code_lengths[-1] - code_lengths))[:-1]
        self.levels, codes = [], self._codes[symbols]
        for depth, bits_below in enumerate(reversed(range(code_lengths[-1]))):
            first_symbol = int(code_lengths.searchsorted(depth, "right"))
            level_start = self._starts[first_symbol]
            active_codes = codes[level_start:].copy()
            child = active_codes >> bits_below
            is_right = (child & 1).astype(bool)
            bits, children = _RankBitVector(is_right), np.arange(
                self._codes[first_symbol] >> bits_below,
                (self._codes[-1] >> bits_below) + 1,
            )
            parent_starts, child_starts = (
                self._starts[self._codes.searchsorted(node << bits_below)]
                for node in (children & ~1, children)
            )
            shifts = child_starts - bits.rank(children & 1, parent_starts - level_start)
            self.levels.append(
                _WaveletLevel(
                    first_symbol, bits, bits_below, children[0], shifts.astype(np.int32)
                )
            )
            for branch_indices in (np.flatnonzero(~is_right), np.flatnonzero(is_right)):
                codes[
                    shifts[child[branch_indices] - children[0]]
                    + np.arange(len(branch_indices))
                ] = active_codes[branch_indices]

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping along the last axis: the count of smaller symbols plus the rank at each position."""
        order = np.argsort(symbols)
        symbols = symbols[order]
        mapped_positions = positions.take(order, axis=-1)
        codes = self._codes[symbols]
        for level in self.levels:
            first_active = symbols.searchsorted(level.first_symbol)
            child = codes[first_active:] >> level.bits_below
            ranks = level.bits.rank(
                child & 1,
                mapped_positions[..., first_active:] - self._starts[level.first_symbol],
            )
            mapped_positions[..., first_active:] = (
                ranks + level.shifts[child - level.first_child]
            )
        result = np.empty_like(mapped_positions)
        result[..., order] = mapped_positions
        return result


class _RangeMinTree:
    """A range-minimum segment tree over small integers, terminated by a 0 sentinel."""

    def __init__(self, values: np.ndarray):
        self._leaves = width = 1 << len(values).bit_length()
        self._least = np.zeros(2 * width, np.min_scalar_type(values.max()))
        self._least[width : width + len(values)] = values
        while width := width // 2:
            children = self._least[2 * width : 4 * width]
            self._least[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._least[positions + self._leaves]

    def first_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the first value below each limit, starting at the corresponding position.

        A ``step`` of 1 searches right, and -1 searches left.
        """
        nodes = positions + self._leaves
        near_side = int(step < 0)
        ascending = descending = np.flatnonzero(self._least[nodes] >= limits)
        while len(ascending):
            neighbors = nodes[ascending] + step
            nodes[ascending] = neighbors = neighbors >> (neighbors & 1 == near_side)
            ascending = ascending[self._least[neighbors] >= limits[ascending]]
        while len(descending := descending[nodes[descending] < self._leaves]):
            near_children = 2 * nodes[descending] + near_side
            nodes[descending] = near_children + step * (
                self._least[near_children] >= limits[descending]
            )
        return nodes - self._leaves


def _build_suffix_array(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and return it with its longest common prefix (LCP) array.

    ``ranks`` gives the sort order of the individual symbols. The last rank must be unique.
    """
    size, ranks_by_level = len(ranks), []
    while True:
        span = 1 << len(ranks_by_level)
        ranks_by_level.append(ranks)
        keys = ranks.astype(np.int64) << 32
        keys[:-span] += ranks[span:]
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.zeros(size, np.int32)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
        if ranks[order[-1]] == size - 1:
            break
    lcp = np.zeros(size, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp[1:] += (ranks[order[1:] + lcp[1:]] == ranks[order[:-1] + lcp[1:]]) << level
    return order, lcp


class FMIndex:
    """An index of one or more texts, where text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]`` from ``doc_ids[i]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        sentinel = int(symbols.max(initial=-1)) + 1
        terminated = np.insert(symbols, offsets[1:], sentinel)
        counts = np.bincount(terminated)
        frequency_ranks = np.argsort(np.argsort(-counts, kind="stable"))
        self._numbers = np.append(
            np.where(counts > 0, frequency_ranks, -1)[:sentinel], -1
        )
        self.size = len(terminated)
        text = frequency_ranks[terminated]

        # Give each sentinel a distinct rank so that no common prefix extends past the end of a text.
        text_offsets = offsets + np.arange(len(offsets))
        ranks = sizes_to_offsets(np.bincount(text)).astype(np.int32)[text]
        ranks[text_offsets[1:] - 1] += np.arange(len(doc_ids), dtype=np.int32)
        suffix_array, lcp = _build_suffix_array(ranks)

        self._doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._common = _RangeMinTree(lcp)
        self._seniority = _RangeMinTree(
            (doc_ranks + 1)[offsets_to_segment_ids(text_offsets)[suffix_array]]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each pattern position, among texts with a smaller doc id."""
        symbols = self._numbers[np.minimum(symbols, len(self._numbers) - 1)]
        statistics = np.zeros(len(symbols), np.int64)
        rank_limits = self._doc_ids.searchsorted(doc_ids) + 1
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        match_lengths = np.zeros_like(positions)
        intervals = np.outer([0, self.size], np.ones_like(positions))

        active = np.arange(len(positions))
        while len(active := active[positions[active] >= starts[active]]):
            symbol = symbols[positions[active]]
            low, high = extended = self.transform.sorted_places(
                np.maximum(symbol, 0), intervals[:, active]
            )
            can_extend = (symbol >= 0) & (
                self._seniority.first_below(low, rank_limits[active], 1) < high
            )
            must_widen = ~can_extend & (match_lengths[active] > 0)
            to_extend = active[can_extend]
            to_widen = active[must_widen]
            to_advance = active[~must_widen]
            intervals[:, to_extend], match_lengths[to_extend] = (
                extended[:, can_extend],
                match_lengths[to_extend] + 1,
            )
            intervals[:, to_widen], match_lengths[to_widen] = self._widen(
                intervals[:, to_widen]
            )
            statistics[positions[to_advance]] = match_lengths[to_advance]
            positions[to_advance] -= 1
        return statistics

    def _widen(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent of each suffix interval and the length of that parent's longest common prefix."""
        prefix_lengths = self._common.at(intervals).max(axis=0)
        parents = np.outer([0, self.size], np.ones(len(prefix_lengths), np.int64))
        non_root = np.flatnonzero(prefix_lengths)
        for bound, step in enumerate((-1, 1)):
            parents[bound, non_root] = self._common.first_below(
                intervals[bound, non_root], prefix_lengths[non_root], step
            )
        return parents, prefix_lengths
