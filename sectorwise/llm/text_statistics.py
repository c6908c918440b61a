"""Language-independent, document-level statistics for distinguishing prose from lists, spam and noise."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sectorwise.llm.chunks import (
    Chunk,
    Words,
    iter_chunks,
    find_run_offsets,
    mix,
    offsets_to_segment_ids,
    segment_sums,
)

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "words_per_sentence",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_SHORT_WORD_LENGTH = 3
# A chunk has fewer than 2**20 texts, which leaves this many bits for a hash packed into an int64 with its text index.
_HASH_BITS = 43


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _distinct_and_max_counts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys = np.sort(
        offsets_to_segment_ids(offsets) << _HASH_BITS
        | (mix(hashes) >> 64 - _HASH_BITS).view(np.int64)
    )
    runs = find_run_offsets(keys)
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    text_idx = keys[runs[:-1]] >> _HASH_BITS
    np.maximum.at(max_counts, text_idx, np.diff(runs))
    return np.bincount(text_idx, minlength=len(max_counts)), max_counts


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_divide(
        np.diff(offsets) - _distinct_and_max_counts(hashes, offsets)[0],
        np.diff(offsets),
    )


def _compute_statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    is_first_byte = chunk.data & 0xC0 != 0x80
    is_visible = ~chunk.is_space()
    is_digit = chunk.is_between("0", "9")
    is_letter = chunk.is_alphanumeric() & ~is_digit
    is_upper = chunk.is_between("A", "Z") | chunk.is_non_ascii("Lu")
    is_punctuation = np.isin(chunk.data, list(b".,;:'\"-()"))
    words = Words.of(chunk, is_visible)
    lines = Words.of(chunk, chunk.data != ord("\n"))

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask & is_first_byte, chunk.offsets)

    def compute_word_share(mask: np.ndarray) -> np.ndarray:
        return _safe_divide(segment_sums(mask, words.offsets), n_words)

    n_words = np.diff(words.offsets)
    n_visible = count_chars(is_visible)
    n_letters = count_chars(is_letter)
    letters_per_word = segment_sums(
        is_letter & is_first_byte, np.append(words.starts, len(chunk.data))
    )
    n_sentences = segment_sums(
        np.isin(chunk.data[words.stops - 1], list(b".!?")), words.offsets
    )
    repeats_previous = np.append(words.hashes == np.roll(words.hashes, 1), False)
    repeats_previous[words.offsets] = False
    n_distinct, top_word_counts = _distinct_and_max_counts(words.hashes, words.offsets)
    trigrams, _, trigram_offsets = words.grams(3)
    return {
        "words": n_words.astype(float),
        "word_length": _safe_divide(n_visible, n_words),
        "words_per_line": _safe_divide(n_words, np.diff(lines.offsets)),
        "words_per_sentence": _safe_divide(n_words, n_sentences),
        "letter_share": _safe_divide(n_letters, n_visible),
        "upper_case_share": _safe_divide(count_chars(is_upper), n_letters),
        "digit_share": _safe_divide(count_chars(is_digit), n_visible),
        "symbol_share": _safe_divide(
            count_chars(is_visible & ~(is_letter | is_digit | is_punctuation)),
            n_visible,
        ),
        "short_word_share": compute_word_share(
            (letters_per_word > 0) & (letters_per_word <= _SHORT_WORD_LENGTH)
        ),
        "letterless_word_share": compute_word_share(letters_per_word == 0),
        "distinct_word_share": _safe_divide(n_distinct, n_words),
        "top_word_share": _safe_divide(top_word_counts, n_words),
        "stutter_share": compute_word_share(repeats_previous[:-1]),
        "repeated_trigram_share": _duplicate_fraction(trigrams, trigram_offsets),
        "repeated_line_share": _duplicate_fraction(lines.hashes, lines.offsets),
    }


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of the ``STATISTICS``. All fields are 0 for null or empty text.

    Words are split on ASCII whitespace. Character shares are relative to non-whitespace characters, except
    ``upper_case_share``, which is relative to letters. ``stutter_share`` is the fraction of words that repeat the
    previous word.
    """

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        chunk_stats = [_compute_statistics(chunk) for _, chunk in iter_chunks(texts)]
        columns = [
            np.concatenate([stats[name] for stats in chunk_stats])
            for name in STATISTICS
        ]
        return pa.StructArray.from_arrays(columns, STATISTICS)

    return statistics(text)
