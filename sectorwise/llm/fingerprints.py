"""Similarity digests from statistically improbable features (Roussev, 2010).

Each byte window gets an entropy score, and scores are ranked by their rarity in the corpus. A window is selected as
a feature if it is the rarest in enough sliding ranges, so selection depends only on nearby bytes. Features are stored
in a sequence of small Bloom filters, and similarity is the bit overlap between filters beyond that expected by chance.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from sectorwise.llm.chunks import (
    Chunk,
    iter_chunks,
    find_run_offsets,
    hash_spans,
    mix,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from sectorwise.llm.corpus import select_text_columns
from sectorwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from sectorwise.runtime import ensure_parallelism

# About five words. Also the number of windows per sliding range, so no range contains windows from two texts.
WINDOW = 32
MIN_POPULARITY = 8
# Entropy scores range from 0 (a single repeated byte) to this value (all bytes distinct).
MAX_ENTROPY_SCORE = 1000
# Windows below this score are padding or separator lines. They are not distinctive, so they rank last even if rare.
MIN_ENTROPY_SCORE = 100

# Shorter texts have so few windows that a single edit can change them all, so they also get small-window features.
SHORT_TEXT_BYTES = 4 * WINDOW
SMALL_WINDOW = 4

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Overlap up to this fraction of the range between chance overlap and full overlap scores zero.
CUTOFF = 0.3

# Window entropy decreases with the sum of c * log2(c) over its byte counts. These are the increments of that sum,
# in fixed point so that rolling updates do not accumulate rounding error.
_FRACTION_BITS = 8
_COUNTS = np.arange(1, WINDOW + 1)
_ENTROPY_DELTAS = np.diff(
    np.rint(
        _COUNTS
        * np.log2(_COUNTS)
        / (WINDOW * np.log2(WINDOW))
        * (MAX_ENTROPY_SCORE << _FRACTION_BITS)
    ),
    prepend=0,
).astype(np.int32)
_NO_WINDOW = MAX_ENTROPY_SCORE + 1
_POSITION_BITS = 32
_PAIR_BATCH_SIZE = 1 << 14


def compute_entropy_scores(chunk: Chunk) -> np.ndarray:
    """Return the entropy score of the window ending at each byte, or ``MAX_ENTROPY_SCORE + 1`` if it is incomplete."""
    data = chunk.data
    matches_before = np.zeros(len(data), np.uint8)
    matches_after = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        is_match = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_match
        matches_after[:-distance] += is_match
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW])
    scores = MAX_ENTROPY_SCORE - (np.cumsum(deltas, dtype=np.int32) >> _FRACTION_BITS)
    scores[
        concat_ranges(
            chunk.offsets[:-1], np.minimum(np.diff(chunk.offsets), WINDOW - 1)
        )
    ] = _NO_WINDOW
    return scores


def fit_rarity_ranks(docs: DataFrame) -> tuple[int, ...]:
    """Rank entropy scores by their window count in the corpus, rarest first. Ties go to the lower score.

    Reuse the result for new texts: fingerprints are only comparable if they were built with the same ranks.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(_NO_WINDOW + 1, np.int64)
        for _, chunk in iter_text_chunks(batches):
            counts += np.bincount(compute_entropy_scores(chunk), minlength=len(counts))
        yield {"grade": np.flatnonzero(counts), "windows": counts[counts > 0]}

    partial_counts = map_batches(
        ensure_parallelism(select_text_columns(docs).select("text")),
        count_partition,
        "grade int, windows bigint",
    )
    window_counts = dict(partial_counts.groupBy("grade").sum("windows").collect())
    scores_by_rarity = sorted(
        range(MAX_ENTROPY_SCORE + 1),
        key=lambda score: (score < MIN_ENTROPY_SCORE, window_counts.get(score, 0)),
    )
    return tuple(np.argsort(scores_by_rarity).tolist())


def select_feature_ends(chunk: Chunk, rarity_ranks: tuple[int, ...]) -> np.ndarray:
    """Return the last-byte positions of the windows that are rarest in at least ``MIN_POPULARITY`` sliding ranges.

    Ties within a range go to the leftmost window.
    """
    rank_keys = np.array([*rarity_ranks, _NO_WINDOW], np.int64) << _POSITION_BITS
    rolling_min = np.pad(
        rank_keys.take(compute_entropy_scores(chunk)) | np.arange(len(chunk.data)),
        WINDOW - 1,
        constant_values=rank_keys[-1],
    )
    for shift in (1 << exponent for exponent in range(WINDOW.bit_length() - 1)):
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
    run_offsets = find_run_offsets(rolling_min)
    selected_keys = rolling_min[
        run_offsets[:-1][np.diff(run_offsets) >= MIN_POPULARITY]
    ]
    return selected_keys[selected_keys < rank_keys[-1]] & (1 << _POSITION_BITS) - 1


def _hash_rare_windows(
    chunk: Chunk, rarity_ranks: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and text indices of the selected windows. Texts shorter than a window are hashed whole."""
    sizes = np.diff(chunk.offsets)
    ends = np.sort(
        np.append(
            select_feature_ends(chunk, rarity_ranks),
            chunk.offsets[1:][(sizes > 0) & (sizes < WINDOW)] - 1,
        )
    )
    text_ids = chunk.offsets.searchsorted(ends, "right") - 1
    widths = np.minimum(sizes[text_ids], WINDOW)
    return mix(hash_spans(chunk.data, ends + 1 - widths, widths)), text_ids


def _hash_small_windows(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and text indices of small windows sampled from short texts.

    Texts of up to ``WINDOW`` bytes keep all of them. Above that, each is dropped at a text size derived from its hash,
    so texts of similar size sample the same windows and similarity has no discontinuity at ``SHORT_TEXT_BYTES``.
    """
    sizes = np.diff(chunk.offsets)
    counts = np.where(
        sizes < SHORT_TEXT_BYTES, np.maximum(sizes - SMALL_WINDOW + 1, 0), 0
    )
    starts = concat_ranges(chunk.offsets[:-1], counts)
    text_ids = offsets_to_segment_ids(sizes_to_offsets(counts))
    hashes = mix(hash_spans(chunk.data, starts, np.full(len(starts), SMALL_WINDOW)))
    is_sampled = sizes[text_ids] <= WINDOW + mix(hashes) % (SHORT_TEXT_BYTES - WINDOW)
    return hashes[is_sampled], text_ids[is_sampled]


def _build_bloom_filters(
    chunk: Chunk, rarity_ranks: tuple[int, ...], small_features: bool
) -> list[bytes]:
    """Deduplicate each text's features and insert them, in order, into a sequence of fixed-capacity Bloom filters."""
    hashes, text_ids = _hash_rare_windows(chunk, rarity_ranks)
    if small_features:
        hashes, text_ids = map(
            np.concatenate, zip((hashes, text_ids), _hash_small_windows(chunk))
        )
    first_indices = np.unique(hashes + text_ids.astype(np.uint64), return_index=True)[1]
    first_indices = first_indices[np.lexsort((first_indices, text_ids[first_indices]))]
    hashes = hashes[first_indices]
    text_ids = text_ids[first_indices]

    feature_counts = np.bincount(text_ids, minlength=len(chunk))
    filter_offsets = sizes_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_ids = (
        filter_offsets[text_ids]
        + (np.arange(len(text_ids)) - sizes_to_offsets(feature_counts)[text_ids])
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_ids, bit_indices] = True
    return [
        filters.tobytes()
        for filters in np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
    ]


def fingerprint(
    text: Column | str, rarity_ranks: tuple[int, ...], small_features: bool = True
) -> Column:
    """Return a text's similarity digest: a checksum of ``rarity_ranks``, a colon, and base64-encoded Bloom filters.

    Identical texts have identical fingerprints, and null or empty texts have no filters. With ``small_features``, texts
    under ``SHORT_TEXT_BYTES`` also get hash-sampled ``SMALL_WINDOW``-byte windows. The checksum covers this flag too.
    """
    prefix = b"%08x:" % zlib.crc32(np.array(rarity_ranks, "<u2"), not small_features)

    @arrow_udf("string")
    def improbable_features(texts: pa.Array) -> pa.Array:
        digests = (
            digest
            for _, chunk in iter_chunks(texts)
            for digest in _build_bloom_filters(chunk, rarity_ranks, small_features)
        )
        return pa.array(
            [prefix + base64.b64encode(digest) for digest in digests], pa.string()
        )

    return improbable_features(text)


def _decode_bloom_filters(encoded: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(encoded), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )


def compare(first: str | None, second: str | None) -> float | None:
    """Return the chance-adjusted fraction of bits two fingerprints share, scoring each filter by its best match."""
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    (left_checksum, left_filters), (right_checksum, right_filters) = first.split(
        ":"
    ), second.split(":")
    if left_checksum != right_checksum:
        raise ValueError("these fingerprints were made with different rarity ranks")
    if not left_filters or not right_filters:
        return 0.0

    left_filters, right_filters = _decode_bloom_filters(
        left_filters
    ), _decode_bloom_filters(right_filters)
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float)
        for filters in (left_filters, right_filters)
    )
    left_shared = 0.0
    right_shared = 0.0
    batch_size = max(_PAIR_BATCH_SIZE // len(right_filters), 1)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(left_filters), batch_size)
    ):
        overlap = np.bitwise_count(left_filters[batch, None] & right_filters).sum(
            axis=2, dtype=float
        )
        max_overlap = np.minimum(left_bits[batch, None], right_bits)
        expected_overlap = left_bits[batch, None] * right_bits / FILTER_BITS
        threshold = expected_overlap + CUTOFF * (max_overlap - expected_overlap)
        shared = (
            max_overlap * np.maximum(overlap - threshold, 0) / (max_overlap - threshold)
        )
        left_shared = left_shared + shared.max(axis=1).sum()
        right_shared = np.maximum(right_shared, shared.max(axis=0))
    return min(
        float(
            (left_shared + right_shared.sum()) / (left_bits.sum() + right_bits.sum())
        ),
        1.0,
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return a symmetric similarity from 0 (unrelated) to 1 (identical), or null if either fingerprint is null."""

    @arrow_udf("double")
    def bit_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compare, left.to_pylist(), right.to_pylist())), pa.float64()
        )

    return bit_overlap(first, second)


def fingerprint_documents(
    docs: DataFrame, rarity_ranks: tuple[int, ...], small_features: bool = True
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, using ranks from :func:`fit_rarity_ranks`.

    Duplicate rows and null ids are preserved. Texts are never truncated, so each must fit in a task's memory.
    Empty input returns no rows.
    """
    return ensure_parallelism(select_text_columns(docs)).select(
        "doc_id", fingerprint("text", rarity_ranks, small_features).alias("fingerprint")
    )
