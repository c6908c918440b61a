"""Vectorized utilities that store batches of texts as byte arrays and compute 64-bit word and n-gram hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at once. Intermediate arrays are tens of times larger than the text.
CHUNK_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Start and end code points of the ranges covering Thai and Lao, Myanmar, Khmer, and CJK ideographs and kana.
_UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x0F00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x2E80,
    0xA000,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
    0x20000,
    0x40000,
)
_UNSPACED_UTF8_PREFIXES = np.array(
    [
        int.from_bytes(chr(point).encode()[:3], "big")
        for point in _UNSPACED_SCRIPT_BOUNDS
    ],
    np.uint64,
)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def batch_slices(sizes, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array with one element per segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Chunk:
    """A batch of complete UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunk:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Chunk:
        """Lowercase the texts, mapping each code point to exactly one code point."""
        return Chunk.of(
            pc.utf8_lower(
                to_binary_array(self.data, self.offsets).view(pa.large_string())
            )
        )

    def ascii_lower(self) -> Chunk:
        return Chunk(
            self.data | (self.is_between("A", "Z").view(np.uint8) << 5), self.offsets
        )

    def is_between(self, first: str, last: str) -> np.ndarray:
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def is_space(self) -> np.ndarray:
        """Return a byte mask of ASCII whitespace."""
        return (self.data == ord(" ")) | self.is_between("\t", "\r")

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the chunk to code point offsets."""
        return byte_offsets - np.flatnonzero(self.data & 0xC0 == 0x80).searchsorted(
            byte_offsets
        )

    def is_non_ascii(self, *categories: str) -> np.ndarray:
        """Return a byte mask of non-ASCII characters whose Unicode category starts with one of ``categories``."""
        starts = np.flatnonzero(self.data >= 0xC0)
        sizes = 2 + (self.data[starts] >= 0xE0) + (self.data[starts] >= 0xF0)
        characters = pc.dictionary_encode(
            pa.array(_sliding_uint64_view(self.data)[starts] & _BYTE_MASKS[sizes])
        )
        encoded = (
            code.to_bytes(4, "little") for code in characters.dictionary.to_pylist()
        )
        in_category = [
            unicodedata.category(utf8.decode(errors="replace")[0]).startswith(
                categories
            )
            for utf8 in encoded
        ]
        char_mask = np.array(in_category, bool)[characters.indices.to_numpy()]
        byte_mask = np.zeros(len(self.data) + 3, bool)
        byte_mask[concat_ranges(starts[char_mask], sizes[char_mask])] = True
        return byte_mask[: len(self.data)]

    def unspaced_edges(self) -> np.ndarray:
        """Return the start and end byte offsets of characters in scripts that don't separate words with spaces."""
        starts = np.flatnonzero(self.data >= 0xE0)
        prefixes = _sliding_uint64_view(self.data)[starts].byteswap() >> 40
        starts = starts[
            _UNSPACED_UTF8_PREFIXES.searchsorted(prefixes, "right") % 2 == 1
        ]
        return np.stack(
            [
                starts,
                np.minimum(starts + 3 + (self.data[starts] >= 0xF0), len(self.data)),
            ]
        )

    def is_alphanumeric(self) -> np.ndarray:
        is_ascii_alnum = (
            self.is_between("a", "z")
            | self.is_between("A", "Z")
            | self.is_between("0", "9")
        )
        return is_ascii_alnum | self.is_non_ascii("L", "M", "N")


def iter_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Chunk]]:
    """Yield ``(row slice, chunk)`` pairs for a text column. A text is never split across chunks."""
    for rows in batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit
    ):
        yield rows, Chunk.of(texts[rows])


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 starting at byte ``i``."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = _sliding_uint64_view(data)
    hashes = (
        mix(blocks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) << 3
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & _BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix(mix(tail_blocks) + offsets.astype(np.uint64)),
        sizes_to_offsets(tail_counts),
        np.uint64,
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The hashes and byte spans of the words in a chunk. ``offsets`` delimits the words of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, chunk: Chunk, in_word: np.ndarray, boundaries: np.ndarray | int = 0
    ) -> Words:
        """Tokenize each text into runs of bytes where ``in_word`` is true, also splitting at ``boundaries``."""
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[chunk.offsets] = continues_word[boundaries] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            hash_spans(chunk.data, starts, stops - starts),
            starts,
            stops,
            starts.searchsorted(chunk.offsets),
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram hashes, the index of each n-gram's first word, and the offsets of each text's n-grams.

        A text with fewer than ``n`` words yields one n-gram of all its words; a text without words yields none.
        """
        word_counts = np.diff(self.offsets)
        padded = np.insert(self.hashes, np.repeat(self.offsets[1:], n - 1), 0)
        num_windows = max(len(padded) - n + 1, 0)
        rolling_hashes = padded[:num_windows].copy()
        for shift in range(1, n):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift + num_windows]
        ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
        hashes = rolling_hashes[
            concat_ranges(sizes_to_offsets(word_counts + n - 1)[:-1], ngram_counts)
        ]
        return (
            hashes,
            concat_ranges(self.offsets[:-1], ngram_counts),
            sizes_to_offsets(ngram_counts),
        )
