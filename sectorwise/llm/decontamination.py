"""Detect benchmark items that have leaked into training documents, using seeding and local alignment.

Text is tokenized into lowercase alphanumeric words, so whitespace and punctuation are ignored. In scripts written
without spaces, each character is a word. The benchmark is split into size-bounded blocks, which are matched against
all documents one at a time. Each block takes two passes, and no text is shuffled:

1. Count the block's words and trigrams in the corpus, and select rare trigrams as seeds. The trigrams include
   skip-grams, so a copy still contains seeds even if every second or third word has been changed.
2. Pair the passage around each seed hit with the seed's item, and score the pair with word-level Smith-Waterman
   alignment, which allows for substitutions, insertions and deletions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline

from sectorwise.llm.chunks import (
    Chunk,
    Words,
    iter_chunks,
    find_run_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    batch_slices,
    concat_ranges,
    segment_sums,
)
from sectorwise.llm.corpus import doc_key, join_documents, select_text_columns
from sectorwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from sectorwise.runtime import ensure_parallelism, stage

log = logging.getLogger(__name__)

# Maximum bytes of benchmark text per broadcast block.
BLOCK_BYTES = 1 << 23

MATCH, MISMATCH, GAP = 2, -1, -1

SEED_WORDS = 3
# Relative word positions for each trigram shape. The same three words match across any two shapes.
SEED_SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
# A trigram is rare if it occurs at no more than one in 2**RARE_BITS corpus positions.
RARE_BITS = 24
# In each window of this many consecutive trigrams of an item, the rarest is a seed even if it isn't rare.
SEED_SPACING = 6
# A short item expected by chance at more than one in 2**MIN_INFORMATIVE_BITS positions is not evidence of a leak in a
# long document.
MIN_INFORMATIVE_BITS = 44
# In scripts without spaces, this many characters count as one word towards the thresholds.
CHARACTERS_PER_WORD = 3

LEAK_FIELDS = (
    "item_id: bigint, score: bigint, similarity: double, start: bigint, stop: bigint"
)

# Assumed vocabulary size for add-one smoothing of word counts, so that every word is rare in a tiny corpus.
_ASSUMED_WORDS = 50_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELL_BATCH_SIZE = 1 << 16
_HIT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Thresholds:
    """Score thresholds for reporting an alignment as a leak.

    An alignment must reach ``similarity`` times the score of a verbatim copy of the item. This threshold is clamped
    between the scores of ``least_words`` and ``enough_words`` verbatim words. An item shorter than ``least_words``
    must match verbatim in full.
    """

    similarity: float = 0.5
    enough_words: int = 13
    least_words: int = 8

    def needed(self, sizes: np.ndarray, effective_sizes: np.ndarray) -> np.ndarray:
        """Return each item's minimum score, given its token count and the equivalent count of space-delimited words."""
        bounds = np.multiply.outer(
            [self.least_words, self.enough_words], sizes
        ) / np.maximum(effective_sizes, 1e-9)
        return MATCH * np.minimum(
            np.clip(self.similarity * sizes, *bounds.round(6)), sizes
        )


def _tokenize(chunk: Chunk) -> tuple[Chunk, Words]:
    lowered = chunk.lower()
    return lowered, Words.of(
        lowered, lowered.is_alphanumeric(), lowered.unspaced_edges()
    )


def _hash_ngrams(
    words: Words, shapes: Sequence[tuple[int, ...]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shape, yield the n-gram hashes and their starting word indices. N-grams never cross text boundaries."""
    for shape in shapes:
        num_windows = max(len(words.hashes) - shape[-1], 0)
        hashes = reduce(
            lambda acc, shift: acc * _HASH_MULTIPLIER
            + words.hashes[shift : shift + num_windows],
            shape,
            np.uint64(0),
        )
        ngram_starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - shape[-1], 0)
        )
        yield hashes[ngram_starts], ngram_starts


def smith_waterman(
    passages: np.ndarray,
    offsets: np.ndarray,
    items: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Find the best local alignment of each passage with its item.

    Passage ``i`` is ``passages[offsets[i]:offsets[i + 1]]`` and its item is ``items[starts[i]:][:sizes[i]]``. Returns
    three rows: the scores, and the indices of the first and last aligned word within each passage.

    The passages are concatenated into one dynamic programming row, which is updated once per item word. Each cell
    packs its score times ``scale`` plus the start position of its alignment. With a linear gap penalty, gaps along a
    row reduce to a cumulative maximum after adding ``gap_bias``. The bias jumps by more than any possible score
    between passages, so alignments cannot cross passage boundaries.
    """
    positions = np.arange(len(passages))
    passage_idx = offsets_to_segment_ids(offsets)
    scale = len(passages) + 1
    gap_bias = (positions * -GAP + passage_idx * (MATCH * int(sizes.max()) + 1)) * scale
    row = best = empty = positions + 1
    for word_idx in range(sizes.max()):
        is_match = (
            passages == items[starts + np.minimum(word_idx, sizes - 1)][passage_idx]
        ) & (word_idx < sizes)[passage_idx]
        diagonal = np.roll(row, 1)
        diagonal[offsets[:-1]] = offsets[:-1]
        row = np.maximum(
            diagonal + np.where(is_match, MATCH * scale, MISMATCH * scale),
            row + GAP * scale,
        )
        row = np.maximum.accumulate(np.maximum(row, empty) + gap_bias) - gap_bias
        best = np.maximum(best, row)
    last = (
        scale
        - 1
        - np.maximum.reduceat(
            best // scale * scale + scale - 1 - positions, offsets[:-1]
        )
        % scale
    )
    return np.stack(
        [best[last] // scale, best[last] % scale - offsets[:-1], last - offsets[:-1]]
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items with their word hashes, minimum scores and an inverted index of seed positions.

    Each item is matched only against texts whose word count is at most its ``widest`` value.
    """

    item_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray
    widest: np.ndarray
    shapes: tuple[tuple[int, ...], ...]
    seeds: pd.Index
    seed_offsets: np.ndarray
    seed_places: np.ndarray

    def leaks(self, chunk: Chunk) -> pa.Array:
        """List the leaked items in each text with their best alignments, breaking ties by earliest position."""
        lowered, words = _tokenize(chunk)
        alignments = [
            self._align(words, *passages) for passages in self._passages(words)
        ]
        matches = np.concatenate([np.empty((4, 0), np.int64), *alignments], axis=1)
        item, score, first, _ = matches = matches[
            :, matches[1] >= self.needed[matches[0]]
        ]
        pair_key = (words.offsets.searchsorted(first, "right") - 1) * len(
            self.needed
        ) + item
        order = np.lexsort((first, -score, pair_key))
        best_idx = order[find_run_offsets(pair_key[order])[:-1]]

        (item, score, first, last), doc = matches[:, best_idx], pair_key[
            best_idx
        ] // len(self.needed)
        doc_start, start, stop = lowered.characters_before(
            np.stack([lowered.offsets[doc], words.starts[first], words.stops[last]])
        )
        similarity = score / (MATCH * self._sizes(item))
        fields = [
            self.item_ids.take(item),
            score,
            similarity,
            start - doc_start,
            stop - doc_start,
        ]
        leaks = pa.StructArray.from_arrays(
            fields, ["item_id", "score", "similarity", "start", "stop"]
        )
        return pa.ListArray.from_arrays(
            doc.searchsorted(np.arange(len(chunk) + 1)), leaks
        )

    def _sizes(self, item: np.ndarray) -> np.ndarray:
        return self.offsets[item + 1] - self.offsets[item]

    def _passages(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Look up seed hits and yield batches of candidate passages as (item index, first word, word count) arrays.

        A passage covers the span of a verbatim copy, padded by half the item's length on each side. Overlapping
        passages for the same item are merged.
        """
        ngrams, ngram_starts = map(
            np.concatenate, zip(*_hash_ngrams(words, self.shapes))
        )
        seed_idx = self.seeds.get_indexer(ngrams)
        ngram_starts = ngram_starts[seed_idx >= 0]
        seed_idx = seed_idx[seed_idx >= 0]
        hit_counts = self.seed_offsets[seed_idx + 1] - self.seed_offsets[seed_idx]
        for hits in batch_slices(hit_counts, _HIT_BATCH_SIZE):
            text_pos = np.repeat(ngram_starts[hits], hit_counts[hits])
            item_pos = self.seed_places[
                concat_ranges(self.seed_offsets[seed_idx[hits]], hit_counts[hits])
            ]
            doc = words.offsets.searchsorted(text_pos, "right") - 1
            item = self.offsets.searchsorted(item_pos, "right") - 1
            is_eligible = np.diff(words.offsets)[doc] <= self.widest[item]
            if not is_eligible.any():
                continue
            text_pos = text_pos[is_eligible]
            item_pos = item_pos[is_eligible]
            doc = doc[is_eligible]
            item = item[is_eligible]
            copy_start = text_pos - (item_pos - self.offsets[item])
            size = self._sizes(item)

            # Offset each item into a disjoint range so that one sort can merge the intervals of all items.
            stride = len(words.hashes) + 1
            starts = np.sort(
                np.maximum(copy_start - size // 2, words.offsets[doc]) + item * stride
            )
            ends = np.sort(
                np.minimum(copy_start + size + size // 2, words.offsets[doc + 1])
                - 1
                + item * stride
            )
            is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
            starts = starts[is_boundary[:-1]]
            ends = ends[is_boundary[1:]]
            for batch in batch_slices(ends - starts + 1, _CELL_BATCH_SIZE):
                yield *np.divmod(starts[batch], stride), ends[batch] - starts[batch] + 1

    def _align(
        self, words: Words, item: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        passages = words.hashes[concat_ranges(starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        score, first, last = smith_waterman(
            passages, offsets, self.words, self.offsets[item], self._sizes(item)
        )
        return np.stack([item, score, starts + first, starts + last])


def _count_corpus_ngrams(
    corpus: DataFrame, hashes: np.ndarray, shapes: set[tuple[int, ...]]
) -> tuple[np.ndarray, int]:
    """Return the corpus count of each n-gram in ``hashes``, and the total number of words in the corpus."""
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    broadcast_index = corpus.sparkSession.sparkContext.broadcast(
        pd.Index(unique_hashes)
    )
    total_slot = len(unique_hashes)

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(total_slot + 1, np.int64)
        for _, chunk in iter_text_chunks(batches):
            _, words = _tokenize(chunk)
            indices = broadcast_index.value.get_indexer(
                np.concatenate([ngrams for ngrams, _ in _hash_ngrams(words, shapes)])
            )
            np.add.at(counts, indices[indices >= 0], 1)
            counts[total_slot] += len(words.hashes)
        yield {"number": np.flatnonzero(counts), "count": counts[counts > 0]}

    totals = (
        map_batches(corpus, count_partition, "number bigint, count bigint")
        .groupBy("number")
        .sum("count")
        .toArrow()
    )
    broadcast_index.destroy()
    counts = np.zeros(total_slot + 1, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts[inverse], int(counts[total_slot])


def _select_rarest_trigrams(bits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the rarest trigram in each window of ``SEED_SPACING``, or in the whole item if shorter."""
    item = offsets_to_segment_ids(offsets)
    window_start = np.maximum(
        np.minimum(np.arange(len(bits)), offsets[item + 1] - SEED_SPACING),
        offsets[item],
    )
    rarest = window_start
    for step in range(1, SEED_SPACING):
        candidate = np.minimum(window_start + step, offsets[item + 1] - 1)
        rarest = np.where(bits[candidate] > bits[rarest], candidate, rarest)
    return rarest


def _index_block(
    corpus: DataFrame, items: list[tuple[int | None, str]], thresholds: Thresholds
) -> _BenchmarkBlock:
    """Select and index the seeds for a block of benchmark items.

    A trigram's rarity is based on the lower of its observed frequency and its expected frequency if its words were
    independent. Using observed frequency alone, a frequently copied item could go undetected.
    """
    lowered, words = _tokenize(
        Chunk.of(pa.array([text for _, text in items], pa.large_string()))
    )
    sizes = np.diff(words.offsets)
    word_to_item = offsets_to_segment_ids(words.offsets)
    if empty_item_ids := [
        item_id for (item_id, _), size in zip(items, sizes) if not size
    ]:
        log.warning(
            "these benchmark items have no words and cannot be searched: %s",
            empty_item_ids,
        )

    # If an item is too short for a trigram, use the whole item as its seed.
    shapes = (
        *SEED_SHAPES,
        *(tuple(range(size)) for size in range(1, SEED_WORDS) if size in sizes),
    )
    ngrams_by_shape = []
    for shape, (ngrams, ngram_starts) in zip(shapes, _hash_ngrams(words, shapes)):
        fits_item = np.minimum(sizes[word_to_item[ngram_starts]], SEED_WORDS) == len(
            shape
        )
        ngrams_by_shape.append((ngrams[fits_item], ngram_starts[fits_item]))
    ngrams, ngram_starts = map(np.concatenate, zip(*ngrams_by_shape))
    counts, total_words = _count_corpus_ngrams(
        corpus, np.append(words.hashes, ngrams), {(0,), *shapes}
    )
    word_bits, ngram_bits = np.split(
        np.log2((total_words + _ASSUMED_WORDS) / (counts + 1)), [len(words.hashes)]
    )
    expected_bits = [
        word_bits[starts[:, None] + shape].sum(axis=1)
        for shape, (_, starts) in zip(shapes, ngrams_by_shape)
    ]
    bits = np.maximum(ngram_bits, np.concatenate(expected_bits))

    is_seed = bits >= RARE_BITS
    shape_offsets = sizes_to_offsets(list(map(len, expected_bits)))
    is_seed[
        _select_rarest_trigrams(
            bits,
            np.union1d(find_run_offsets(word_to_item[ngram_starts]), shape_offsets),
        )
    ] = True
    unspaced_counts = segment_sums(
        np.isin(words.starts, lowered.unspaced_edges()[0]), words.offsets
    )
    effective_sizes = sizes - unspaced_counts + unspaced_counts / CHARACTERS_PER_WORD
    # Characters within a word are strongly correlated, so discount their information content as well.
    item_bits = (
        segment_sums(word_bits, words.offsets, float)
        * effective_sizes
        / np.maximum(sizes, 1)
    )
    is_informative = (effective_sizes >= thresholds.least_words) | (
        effective_sizes >= SEED_WORDS
    ) & (item_bits >= MIN_INFORMATIVE_BITS)

    seed_order = np.flatnonzero(is_seed)[np.argsort(ngrams[is_seed])]
    run_offsets = find_run_offsets(ngrams[seed_order])
    return _BenchmarkBlock(
        item_ids=pa.array([item_id for item_id, _ in items], pa.int64()),
        words=words.hashes,
        offsets=words.offsets,
        needed=thresholds.needed(sizes, effective_sizes),
        widest=np.where(is_informative, np.inf, 2 * sizes),
        shapes=shapes,
        seeds=pd.Index(ngrams[seed_order][run_offsets[:-1]]),
        seed_offsets=run_offsets,
        seed_places=ngram_starts[seed_order],
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame,
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the deduplicated items in one or more blocks. Only a single-item block can exceed ``BLOCK_BYTES``."""
    block, num_bytes = [], 0
    items_df = benchmark.selectExpr(
        "bigint(item_id)", "ifnull(string(text), '')"
    ).distinct()
    for item_id, text in items_df.toLocalIterator():
        if block and num_bytes + len(text.encode()) > BLOCK_BYTES:
            yield block
            block, num_bytes = [], 0
        block.append((item_id, text))
        num_bytes += len(text.encode())
    yield block


def _search_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds,
    build_result: Callable[[Column], DataFrame],
) -> tuple[list[DataFrame], Column]:
    """Return materialized results for all blocks but the last, and the last block's unevaluated leaks expression.

    ``build_result`` receives the expression that lists a block's leaks in ``text``. Once its result is materialized,
    the block's broadcast is destroyed. The last block, usually the only one, is left for the caller to search.
    """
    corpus = ensure_parallelism(docs.select("text"))
    staged_dfs = []
    for items, next_items in pairwise(chain(_iter_benchmark_blocks(benchmark), [None])):
        broadcast_block = docs.sparkSession.sparkContext.broadcast(
            vars(_index_block(corpus, items, thresholds))
        )

        @arrow_udf(f"array<struct<{LEAK_FIELDS}>>")
        def benchmark_leaks(text: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _BenchmarkBlock(**broadcast_block.value).leaks(chunk)
                    for _, chunk in iter_chunks(text)
                ]
            )

        if next_items:
            staged_dfs.append(stage(build_result(benchmark_leaks("text"))))
            broadcast_block.destroy()
    return staged_dfs, benchmark_leaks("text")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per document and leaked benchmark item. Clean documents produce no rows.

    ``benchmark`` has the columns ``item_id, text``. The result has ``doc_id, item_id``, the alignment ``score``, its
    ``similarity`` from 0 to 1 (a verbatim copy of the whole item), and the matched span of the document as code point
    offsets ``start`` (inclusive) and ``stop`` (exclusive).

    Items without words, including null and empty ones, are skipped and logged in a warning. An item short and common
    enough to occur by chance is a leak only if it makes up at least half of the document. Null ids are preserved.
    Benchmark items are deduplicated, but duplicate documents are each reported. Ties between alignments go to the
    earliest. Texts are never truncated, so each must fit in a task's memory. If either table is empty, so is the
    result.
    """

    def explode_leaks(leaks: Column) -> DataFrame:
        return ensure_parallelism(select_text_columns(docs)).select(
            "doc_id", inline(leaks)
        )

    staged_dfs, leaks = _search_blocks(docs, benchmark, thresholds, explode_leaks)
    return reduce(DataFrame.union, staged_dfs, explode_leaks(leaks))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` detects a leak, preserving all columns.

    The last benchmark block is applied as a plain filter. Any others are searched one at a time, then anti-joined.
    """

    def select_contaminated_keys(leaks: Column) -> DataFrame:
        return (
            ensure_parallelism(select_text_columns(docs))
            .where(F.size(leaks) > 0)
            .select(doc_key())
        )

    staged_dfs, leaks = _search_blocks(
        docs, benchmark, thresholds, select_contaminated_keys
    )
    remaining_df = (
        join_documents(docs, reduce(DataFrame.union, staged_dfs), "left_anti")
        if staged_dfs
        else docs
    )
    return ensure_parallelism(remaining_df).where(F.size(leaks) == 0)
