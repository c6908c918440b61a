"""Encode text with the ``tokenizers`` library, caching token ids so that repeated words are not re-encoded."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sectorwise.llm.chunks import Chunk, to_binary_array, hash_spans, mix

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Tables store token ids as little-endian uint32 values in a binary column.
ID_BYTES = 4
# Bytes of text encoded per batch. Larger batches have a lower proportion of distinct words.
ENCODE_BATCH_BYTES = 1 << 21

# Size limit of each worker's cache of segments and token ids (about 700,000 words). The cache is cleared when full.
_MEMO_BYTES = 32 << 20
_SLOT_BITS = 22

# Tokenizer settings under which no pre-token spans a letter and the following punctuation, or a word and the
# following whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOCAL_PRE_TOKENIZERS = (
    [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    [{**_BYTE_LEVEL, "use_regex": True}],
)
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWERCASE,
)

# With these settings, a word of Latin-1 letters is one pre-token. Unprintable bytes map to U+0100 and above.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _is_split_safe_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and bool(
        re.fullmatch(r"<\|[a-z]+\|>", added_token["content"])
    )


class _ByteArena:
    """Preallocated, reusable storage for byte strings. Entry 0 is always the empty string."""

    def __init__(self):
        self._data = np.empty(_MEMO_BYTES, np.uint8)
        self._offsets = np.zeros(_MEMO_BYTES // 8, np.int64)
        self.count = 1

    @property
    def array(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers)

    def extend(self, chunk: Chunk) -> None:
        used_bytes = self._offsets[self.count]
        self._data = _write_to_buffer(self._data, used_bytes, chunk.data)
        self._offsets = _write_to_buffer(
            self._offsets, self.count, used_bytes + chunk.offsets
        )
        self.count += len(chunk)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocating if it is too small (very long texts only)."""
    if start + len(values) > len(buffer):
        return np.append(buffer[:start], values)
    buffer[start : start + len(values)] = values
    return buffer


class _SegmentCache:
    """Direct-mapped cache from segments to token ids. On a hash collision, the new entry overwrites the slot."""

    def __init__(self):
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._segments = _ByteArena()
        self.ids = _ByteArena()

    def entries(
        self, segments: pa.Array, encode: Callable[[bytes], bytes]
    ) -> np.ndarray:
        """Return the cache entry indices for distinct ``segments``, encoding and inserting any misses."""
        if self._segments.array.nbytes + self.ids.array.nbytes > _MEMO_BYTES:
            self._slots[:], self._segments.count, self.ids.count = 0, 1, 1
        chunk = Chunk.of(segments)
        slots = (
            mix(hash_spans(chunk.data, chunk.offsets[:-1], np.diff(chunk.offsets)))
            >> 64 - _SLOT_BITS
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._segments.array.take(entries), segments)
        )
        new_segments = segments.take(misses)
        encoded = pa.array(
            list(map(encode, new_segments.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        entries[misses] = self._slots[slots[misses]] = self.ids.count + np.arange(
            len(misses)
        )
        self._segments.extend(Chunk.of(new_segments))
        self.ids.extend(Chunk.of(encoded))
        return entries


class Encoder:
    """Encodes text one *segment* at a time, exactly matching the tokenizer with ``add_special_tokens=False``.

    A segment is one or more pre-tokens between boundaries that no token spans, so its ids don't depend on context.
    Safe boundaries are known for byte-level and word-end BPE. For other tokenizers, each text is a single segment.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        settings = json.loads(definition)
        normalizers = _get_component_steps(settings["normalizer"], "normalizers")
        pre_tokenizers = _get_component_steps(
            settings["pre_tokenizer"], "pretokenizers"
        )
        self._is_local = (
            pre_tokenizers in _LOCAL_PRE_TOKENIZERS
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and all(map(_is_split_safe_token, settings["added_tokens"]))
        )
        self._lowers = _LOWERCASE in normalizers
        self._drops_space = _WORD_SPLIT in pre_tokenizers
        self._memo = _SegmentCache()

    def encode(self, chunk: Chunk, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        boundaries = self.segment_offsets(chunk)
        ids, offsets = self.encode_segments(chunk, boundaries)
        offsets = offsets[boundaries.searchsorted(chunk.offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def segment_offsets(self, chunk: Chunk) -> np.ndarray:
        """Return segment boundaries as byte offsets. Within a text, each depends only on its two adjacent characters."""
        is_boundary = np.zeros(len(chunk.data) + 1, bool)
        if self._is_local:
            is_visible = (chunk.data > ord(" ")) & ~chunk.is_non_ascii("Z", "C")
            is_punctuation = chunk.is_between("!", "/") | chunk.is_between(":", "@")
            is_letter = chunk.is_between("a", "z") | chunk.is_between("A", "Z")
            # In UTF-8, Latin-1 letters are the characters with lead byte C3, except × and ÷.
            is_letter[1:] |= (
                (chunk.data[:-1] == 0xC3)
                & (chunk.data[1:] != 0x97)
                & (chunk.data[1:] != 0xB7)
            )
            is_boundary[1:-1] = (
                is_visible[:-1] & chunk.is_space()[1:]
                | is_letter[:-1] & is_punctuation[1:]
            )
        is_boundary[chunk.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode_segments(
        self, chunk: Chunk, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the segments delimited by ``boundaries``, and the per-segment offsets."""
        segments = pc.dictionary_encode(to_binary_array(chunk.data, boundaries))
        entries = self._memo.entries(segments.dictionary, self._encode_segment)
        encoded = Chunk.of(self._memo.ids.array.take(entries.take(segments.indices)))
        return encoded.data.view(np.uint32), encoded.offsets // ID_BYTES

    def _encode_segment(self, segment: bytes) -> bytes:
        """Encode one segment. Plain words are passed directly to the tokenizer's model, which is 4x faster."""
        text = segment.decode(errors="replace")
        word = text.lstrip(" \n") if self._drops_space else text
        if not (self._is_local and _PLAIN_WORD.fullmatch(word)):
            return array(
                "I", self._tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
        pre_token = (
            (word.lower() if self._lowers else word)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_CODE_POINT)
        )
        return array(
            "I", [token.id for token in self._model.tokenize(pre_token)]
        ).tobytes()


def read_definition(path: str | None = None) -> str:
    """Read a tokenizer definition file, defaulting to the word-end BPE in ``$TOKENIZER_DIR``."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer definition and return a function that tasks call to get the encoder.

    Workers reuse broadcast values across tasks, so the encoder and its segment cache are reused as well.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_definition(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
