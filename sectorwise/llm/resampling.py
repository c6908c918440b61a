"""Importance resampling towards a target corpus (Xie et al., NeurIPS 2023), using hashed word n-gram features.

The source and target corpora each give a histogram of feature buckets. Each bucket gets the log ratio of its smoothed
target and source probabilities, and a document's *weight* is the sum of its features' log ratios. Gumbel top-k sampling
then selects documents without replacement, in proportion to their importance. Log ratios, weights and noise are
fixed-point integers (thousandths of a nat), so results do not depend on summation order.

Tokenization is by far the most expensive step, so it runs once and each document's buckets are materialized for both
counting and scoring.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    expr,
    struct,
    when,
)
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from sectorwise.llm.chunks import (
    Chunk,
    to_binary_array,
    iter_chunks,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from sectorwise.llm.corpus import join_documents, text_hash, select_text_columns
from sectorwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from sectorwise.operators.ordering import add_global_row_number
from sectorwise.runtime import run_concurrently, ensure_parallelism, stage

# Word separators in ASCII-lowercased text: every ASCII character except a-z and 0-9.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UNITS_PER_NAT = 1000

# The pre-tokenizer uses about 50 bytes per input byte, so it is given segments small enough to fit in the CPU cache.
_PIECE_BYTES = 1 << 12
# Longer words skip the vectorized path and are checksummed individually.
_SHORT_WORD_BYTES = 40
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class FeatureConfig:
    """Hashing settings: space-joined n-grams of 1 to ``longest`` words are bucketed by CRC-32 modulo ``buckets``."""

    longest: int = 3
    buckets: int = 10_000

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")


@dataclass(frozen=True)
class Draw:
    """Sample a ``share`` (rounded down) of documents with at least ``least_words`` words. ``seed`` seeds the noise."""

    share: Fraction = Fraction(5, 100)
    least_words: int = 20
    seed: int = 42


def _word_offsets(chunk: Chunk, splitter: Split) -> np.ndarray:
    """Return the start and stop byte offsets of each word as two rows. Long texts are segmented at separators."""
    separators = np.append(np.flatnonzero(chunk.data < ord("0")), len(chunk.data))
    bounds = np.union1d(
        chunk.offsets,
        separators[
            separators.searchsorted(np.arange(0, len(chunk.data), _PIECE_BYTES))
        ],
    ).tolist()
    data = chunk.data.tobytes()
    word_offsets = [np.empty(0, np.int64)]
    for start, stop in zip(bounds, bounds[1:]):
        segment = PreTokenizedString(data[start:stop].decode())
        splitter.pre_tokenize(segment)
        words = segment.get_splits(offset_referential="original", offset_type="byte")
        word_offsets.append(
            np.fromiter(
                chain.from_iterable(map(itemgetter(1), words)), np.int64, 2 * len(words)
            )
            + start
        )
    return np.concatenate(word_offsets).reshape(-1, 2).T


def _window_checksums(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, max_n: int
) -> np.ndarray:
    """Return the CRC-32 of the n-grams of 1 to ``max_n`` words ending at each word, ignoring document boundaries.

    Each n-gram's checksum extends that of its (n-1)-gram prefix. Updates are vectorized across words, one byte
    position at a time.
    """
    sizes = stops - starts
    long_words = np.flatnonzero(sizes > _SHORT_WORD_BYTES)
    sizes[long_words] = 0
    order = np.argsort(sizes.astype(np.uint8), kind="stable")
    first_active = sizes[order].searchsorted(np.arange(sizes.max(initial=0)), "right")
    sorted_starts = starts[order]
    byte_columns = [
        data[sorted_starts[first:] + position]
        for position, first in enumerate(first_active)
    ]

    checksums, prefix_states = np.empty((len(starts), max_n), np.uint32), np.full(
        len(starts), 0xFFFFFFFF, np.uint32
    )
    for ngram_crcs in checksums.T:
        states = prefix_states[order]
        for first, column in zip(first_active, byte_columns):
            states[first:] = _CRC_TABLE.take(
                states[first:].astype(np.uint8) ^ column
            ) ^ (states[first:] >> 8)
        ngram_crcs[order] = ~states
        ngram_crcs[long_words] = [
            zlib.crc32(data[starts[i] : stops[i]], int(~prefix_states[i]))
            for i in long_words
        ]
        prefix_states = np.roll(
            _CRC_TABLE.take((~ngram_crcs).astype(np.uint8) ^ ord(" "))
            ^ (~ngram_crcs >> 8),
            1,
        )
    return checksums


def _hash_features(batches: Batches, features: FeatureConfig) -> Iterator[Columns]:
    splitter = Split(Regex(SEPARATORS), behavior="removed")
    for rows, chunk in iter_text_chunks(batches):
        chunk = chunk.ascii_lower()
        starts, stops = _word_offsets(chunk, splitter)
        offsets = starts.searchsorted(chunk.offsets)
        word_positions = concat_ranges(np.zeros(len(chunk), np.int64), np.diff(offsets))
        is_within_text = word_positions[:, None] >= np.arange(features.longest)
        buckets = (
            _window_checksums(chunk.data, starts, stops, features.longest)[
                is_within_text
            ]
            % features.buckets
        )
        feature_offsets = sizes_to_offsets(
            np.minimum(word_positions + 1, features.longest)
        )[offsets]
        yield {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "n_words": np.diff(offsets),
            "n_features": np.diff(feature_offsets),
            "buckets": to_binary_array(buckets.astype(features.dtype), feature_offsets),
        }


def hashed_features(
    docs: DataFrame, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return each document's ``n_words``, ``n_features`` and feature ``buckets`` (packed unsigned integers)."""
    corpus = ensure_parallelism(select_text_columns(docs, text_hash())).withColumn(
        "text", expr("make_valid_utf8(text)")
    )
    schema = "doc_id bigint, text_hash bigint, n_words bigint, n_features bigint, buckets binary"
    return map_batches(corpus, partial(_hash_features, features=features), schema)


def compute_bucket_counts(hashed_df: DataFrame, features: FeatureConfig) -> list[int]:
    """Count the features in each bucket across all rows returned by :func:`hashed_features`."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                Chunk.of(batch["buckets"]).data.view(features.dtype),
                minlength=features.buckets,
            )
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts_df = map_batches(
        hashed_df.select("buckets"), count_partition, "bucket int, count bigint"
    )
    totals = dict(partial_counts_df.groupBy("bucket").sum("count").collect())
    return [totals.get(bucket, 0) for bucket in range(features.buckets)]


def compute_importance_weights(source: list[int], target: list[int]) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to source probability, with add-one smoothing."""
    source_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (source, target)
    )
    ratios = (
        (n_target + 1) * source_total / ((n_source + 1) * target_total)
        for n_source, n_target in zip(source, target)
    )
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int32
    )


def _gumbel_noise(seed: int) -> Column:
    uniform_sql = f"(double(conv(left(sha2(concat('{seed}:', ifnull(string(doc_id), '')), 256), 8), 16, 10)) + 0.5D)"
    return expr(f"floor(-{UNITS_PER_NAT}D * ln(-ln({uniform_sql} / {2**32}D)))")


def _score_and_rank(
    docs: DataFrame, target: DataFrame, features: FeatureConfig, draw: Draw
) -> DataFrame:
    target_texts_df = target.selectExpr("NULL AS doc_id", "text")
    hashed_df, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: stage(hashed_features(docs, features)),
        lambda: compute_bucket_counts(
            hashed_features(target_texts_df, features), features
        ),
    )
    log_ratios = compute_importance_weights(
        compute_bucket_counts(hashed_df, features), target_counts
    )

    @arrow_udf("bigint")
    def sum_log_ratios(buckets: pa.Array) -> pa.Array:
        sums = (
            segment_sums(
                log_ratios.take(chunk.data.view(features.dtype)),
                chunk.offsets // features.dtype.itemsize,
            )
            for _, chunk in iter_chunks(buckets)
        )
        return pa.array(np.concatenate(list(sums)))

    weighted_df = hashed_df.withColumn("weight", sum_log_ratios("buckets")).drop(
        "buckets"
    )
    scored_df = stage(
        weighted_df.withColumn("score", col("weight") + _gumbel_noise(draw.seed))
    )
    is_eligible = col("n_words") >= draw.least_words
    sort_keys = [desc("score"), asc_nulls_last("doc_id"), "text_hash"]
    numbered_df, n_eligible = add_global_row_number(
        scored_df.filter(is_eligible), sort_keys, "rank"
    )
    ranked_df = numbered_df.withColumn(
        "rank", when(col("rank") < math.floor(draw.share * n_eligible), col("rank") + 1)
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    draw: Draw = Draw(),
) -> DataFrame:
    """Compute each document's importance weight against the ``text`` column of ``target``, and sample by weight.

    Returns one row per row of ``docs``: ``doc_id, n_words, n_features, weight``, the ``score`` (weight plus Gumbel
    noise), and the 1-based ``rank`` within the sample, which is null for unsampled documents.

    Null or empty text has no features and a weight of 0. Ties are broken by ascending id, then by text hash. A null id
    is treated as an empty string when generating noise, and sorts last in a tie. Duplicate rows are counted and ranked
    separately. Texts are never truncated, so each must fit in a task's memory. An empty target is treated as uniform
    over the buckets, and an empty corpus returns no rows.
    """
    return _score_and_rank(docs, target, features, draw).drop("text_hash")


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    draw: Draw = Draw(),
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`importance_scores` and their duplicates, keeping all columns."""
    ranked_df = _score_and_rank(docs, target, features, draw)
    sampled_keys_df = stage(
        ranked_df.filter("rank IS NOT NULL").select(
            struct("doc_id", "text_hash").alias("doc")
        )
    )
    return join_documents(docs, sampled_keys_df, "left_semi")
