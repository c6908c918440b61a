"""Exact substring deduplication against earlier documents, using matching statistics from a per-shard FM-index.

Sharding is content-based, so a document need not be searched in every shard. A window's *anchor* is its minimizer, the
smallest hash of its word n-grams, and consecutive windows with the same anchor form a *passage*. Identical windows have
identical anchors, so a passage is searched only in its anchor's shard, and only if another document shares that anchor.

1. Enumerate and hash the passages in one pass, keep those with a shared anchor, and deduplicate them.
2. Extract their text and shuffle it to the shards. Index each shard and stream its passages through the index to find
   matches with earlier documents that are at least one window long.
3. Join the matches back to every occurrence of their passages, and group them by document.

Boilerplate produces hot anchors with too many distinct passages for one shard. Those passages go through the same three
steps again with the whole window as the anchor, which leaves at most one passage per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from sectorwise.llm.chunks import (
    Chunk,
    Words,
    to_binary_array,
    find_run_offsets,
    mix,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from sectorwise.llm.corpus import doc_key, prefiltered_join, select_text_columns
from sectorwise.llm.fm_index import FMIndex
from sectorwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from sectorwise.operators.skew import skew_join, salted_join
from sectorwise.runtime import run_concurrently, ensure_parallelism, stage

WINDOW_WORDS = 50
ANCHOR_WORDS = 12

# Target text size of a shard. Shards are split at the next anchor boundary.
SHARD_BYTES = 1 << 21
MAX_PASSAGES_PER_ANCHOR = 256

SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"

# A passage is searched under its first document's id and under its last, which represents all later documents.
_PASSAGE_VARIANT_SCHEMA = (
    "struct<doc_id: bigint, first_id: bigint, anchor: bigint, content: bigint>"
)
_OCCURRENCES_PER_SALT = 1000
_ANCHOR_BASE = 0x9E3779B97F4A7C15
_CONTENT_BASE = 0xD1342543DE82EF95


def _tokenize(chunk: Chunk) -> Words:
    return Words.of(chunk, ~chunk.is_space())


def _hash_word_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray, base: int
) -> np.ndarray:
    """Return a polynomial hash of each word span ``[start, stop)``."""
    powers, inverses = (
        np.full(len(words.hashes), pow(base, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(words.hashes * powers))
    return mix((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]).view(
        np.int64
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _enumerate_passages(
    batches: Batches, window: int, anchor_words: int
) -> Iterator[Columns]:
    """Yield each document's passages. Every window is in exactly one passage, which has at most ``window`` windows."""
    for rows, chunk in iter_text_chunks(batches):
        words = _tokenize(chunk)
        ngram_starts = np.arange(len(words.hashes) - anchor_words + 1)
        hashes = _hash_word_spans(
            words, ngram_starts, ngram_starts + anchor_words, _ANCHOR_BASE
        )
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - window + 1, 0)
        )
        anchors = _sliding_minimum(hashes, window - anchor_words + 1)[window_starts]
        window_doc_idx = offsets_to_segment_ids(words.offsets)[window_starts]

        runs = np.union1d(find_run_offsets(anchors), find_run_offsets(window_doc_idx))
        first_windows = np.flatnonzero(
            concat_ranges(np.zeros_like(runs[1:]), np.diff(runs)) % window == 0
        )
        starts = window_starts[first_windows]
        doc_idx = window_doc_idx[first_windows]
        sizes = np.diff(first_windows, append=len(window_starts)) + window - 1
        yield {
            "doc": rows["doc"].take(doc_idx),
            "start": starts - words.offsets[doc_idx],
            "size": sizes,
            "anchor": anchors[first_windows],
            "content": _hash_word_spans(words, starts, starts + sizes, _CONTENT_BASE),
        }


def _extract_passage_texts(batches: Batches) -> Iterator[Columns]:
    """Extract the text of the passages listed in each document's ``wanted`` column."""
    for rows, chunk in iter_text_chunks(batches):
        words, passages = _tokenize(chunk), rows["wanted"].flatten()
        doc_idx = np.repeat(np.arange(len(rows)), rows["wanted"].value_lengths())
        first_words = words.offsets[doc_idx] + passages.field("start").to_numpy()
        starts, stops = (
            words.starts[first_words],
            words.stops[first_words + passages.field("size").to_numpy() - 1],
        )
        data = chunk.data.tobytes()
        yield {
            **{name: passages.field(name) for name in ("anchor", "content", "last_id")},
            "first_id": rows["doc"].field("doc_id").take(doc_idx),
            "text": [
                data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
            ],
        }


def _split_into_shards(batches: Batches, limit: int) -> Iterator[pa.RecordBatch]:
    """Split passages into shards at anchor boundaries. The input must be sorted by anchor."""
    pending = []
    for batch in batches:
        passages = pa.concat_batches([*pending, batch])
        anchor_starts = find_run_offsets(passages["anchor"].to_numpy())[:-1]
        shard_starts = anchor_starts[
            find_run_offsets(
                Chunk.of(passages["text"]).offsets[anchor_starts] // limit
            )[:-1]
        ]
        yield from (
            passages[start:stop] for start, stop in zip(shard_starts, shard_starts[1:])
        )
        pending = [passages[shard_starts[-1] :]]
    yield from pending


def _search_shards(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Find each passage variant's maximal matches of at least ``window`` words in earlier documents."""
    for shard in _split_into_shards(batches, shard_bytes):
        chunk = Chunk.of(shard["text"])
        words = _tokenize(chunk)
        tokens = to_binary_array(
            chunk.data[~chunk.is_space()], sizes_to_offsets(words.stops - words.starts)
        )
        token_ids = tokens.dictionary_encode().indices.to_numpy()
        first_ids = shard["first_id"].to_numpy()
        last_ids = shard["last_id"].to_numpy()
        index = FMIndex(token_ids, words.offsets, first_ids)

        duplicate_idx = np.flatnonzero(last_ids > first_ids)
        passage_idx = np.append(np.arange(len(shard)), duplicate_idx)
        doc_ids = np.append(first_ids, last_ids[duplicate_idx])
        sizes = np.diff(words.offsets)[passage_idx]
        offsets = sizes_to_offsets(sizes)
        lengths = index.matching_statistics(
            token_ids[concat_ranges(words.offsets[passage_idx], sizes)],
            offsets,
            doc_ids,
        )

        match_starts = np.flatnonzero(
            (lengths >= window) & (lengths >= np.append(0, lengths[:-1]))
        )
        variant_idx = offsets.searchsorted(match_starts, "right") - 1
        keys = shard.select(["first_id", "anchor", "content"]).take(
            passage_idx[variant_idx]
        )
        yield {
            "doc": keys.add_column(
                0, "doc_id", pa.array(doc_ids[variant_idx])
            ).to_struct_array(),
            "start": match_starts - offsets[variant_idx],
            "size": lengths[match_starts],
        }


def _find_shared_passages(
    corpus: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the occurrences of passages whose anchor appears under more than one ``doc_id``."""
    schema = f"doc {dict(corpus.dtypes)['doc']}, start int, size int, anchor bigint, content bigint"
    passages_df = stage(
        map_batches(
            corpus,
            partial(_enumerate_passages, window=window, anchor_words=anchor_words),
            schema,
        )
    )
    is_shared = expr("min(doc.doc_id) < max(doc.doc_id) AS is_shared")
    anchors_df = stage(
        passages_df.groupBy("anchor")
        .agg(count("*").alias("count"), is_shared)
        .filter("is_shared")
    )
    shared_df = salted_join(
        passages_df,
        anchors_df.hint("merge"),
        "anchor",
        "left_semi",
        "doc",
        anchors_df,
        _OCCURRENCES_PER_SALT,
    )
    return stage(
        shared_df.selectExpr(
            "doc", "start", "size", "struct(anchor, content) AS passage"
        )
    )


def _deduplicate_passages(corpus: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return one row per distinct passage, with its text and the ids of the first and last documents containing it."""
    distinct_df = occurrences_df.groupBy("passage").agg(
        expr("min(struct(doc, start, size)) AS first"),
        expr("max(doc.doc_id) AS last_id"),
    )
    passage_list = expr(
        "collect_list(struct(passage.anchor, passage.content, first.start, first.size, last_id))"
    )
    doc_passages_df = stage(
        distinct_df.groupBy(col("first.doc").alias("doc")).agg(
            passage_list.alias("wanted")
        )
    )
    schema = (
        "anchor bigint, content bigint, first_id bigint, last_id bigint, text string"
    )
    return stage(
        map_batches(
            prefiltered_join(corpus, doc_passages_df), _extract_passage_texts, schema
        )
    )


def _merge_overlapping_matches(condition: str) -> Column:
    """Build an aggregate that collects a passage's matches satisfying ``condition`` and merges overlapping spans."""
    last_sql = "try_element_at(runs, -1)"
    extended_sql = f"struct({last_sql}.start AS start, greatest({last_sql}.size, next.start + next.size - {last_sql}.start) AS size)"
    merge_sql = f"""if(next.start <= {last_sql}.start + {last_sql}.size,
                  array_append(slice(runs, 1, size(runs) - 1), {extended_sql}), array_append(runs, next))"""
    sorted_sql = (
        f"sort_array(collect_list(struct(start, size)) FILTER (WHERE {condition}))"
    )
    empty_sql = "CAST(array() AS array<struct<start: int, size: int>>)"
    return expr(f"aggregate({sorted_sql}, {empty_sql}, (runs, next) -> {merge_sql})")


def _matches(corpus: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Find the word spans (``start``, ``size``) that also occur in a document whose ``doc`` key has a smaller id."""
    occurrences_df = _find_shared_passages(corpus, window, anchor_words)
    passages_df = _deduplicate_passages(corpus, occurrences_df)
    hot_anchors_df = stage(
        passages_df.groupBy("anchor")
        .count()
        .filter(f"count > {MAX_PASSAGES_PER_ANCHOR}")
        .select("anchor")
    )
    needs_split = anchor_words < window and not hot_anchors_df.isEmpty()

    def search_regular_anchors() -> DataFrame:
        regular_df = (
            skew_join(
                passages_df, hot_anchors_df, "anchor", "left_anti", row_id="content"
            )
            if needs_split
            else passages_df
        )
        search = partial(_search_shards, window=window, shard_bytes=SHARD_BYTES)
        partitioned_df = regular_df.repartition("anchor").sortWithinPartitions("anchor")
        return stage(
            map_batches(
                partitioned_df,
                search,
                f"doc {_PASSAGE_VARIANT_SCHEMA}, start int, size int",
            )
        )

    def search_hot_anchors() -> DataFrame:
        variants_df = (
            skew_join(
                passages_df, hot_anchors_df, "anchor", "left_semi", row_id="content"
            )
            .withColumn(
                "doc_id", expr("explode(array_distinct(array(first_id, last_id)))")
            )
            .selectExpr("struct(doc_id, first_id, anchor, content) AS doc", "text")
        )
        return stage(_matches(variants_df, window, window))

    searches = (
        [search_regular_anchors, search_hot_anchors]
        if needs_split
        else [search_regular_anchors]
    )
    matches_df = reduce(
        DataFrame.union, run_concurrently(corpus.sparkSession, *searches)
    )
    is_first = "doc.doc_id = doc.first_id"
    passage_matches_df = matches_df.groupBy(
        expr("struct(doc.anchor, doc.content) AS passage"), "doc.first_id"
    ).agg(
        _merge_overlapping_matches(is_first).alias("in_first"),
        _merge_overlapping_matches(f"NOT {is_first}").alias("in_later"),
    )
    explode_sql = (
        "inline(if(doc.doc_id = first_id, in_first, in_later)) AS (offset, size)"
    )
    joined_df = skew_join(
        occurrences_df, stage(passage_matches_df), "passage", "inner", row_id="doc"
    ).selectExpr("doc", "start", explode_sql)
    return joined_df.selectExpr("doc", "start + offset AS start", "size")


def _remove_matched_words(batches: Batches, keep_spacing: bool) -> Iterator[Columns]:
    """Remove the words covered by each document's ``matches`` from its text."""
    for rows, chunk in iter_text_chunks(batches):
        # Append a space to each text so that every word is followed by a byte that can serve as a separator.
        chunk = Chunk(
            np.insert(chunk.data, chunk.offsets[1:], ord(" ")),
            chunk.offsets + np.arange(len(chunk) + 1),
        )
        words = _tokenize(chunk)
        matches = rows["matches"].flatten()
        starts = np.repeat(
            words.offsets[:-1], rows["matches"].value_lengths().fill_null(0)
        )
        starts += matches.field("start").to_numpy()
        max_stops = np.zeros(len(words.hashes), np.int64)
        np.maximum.at(max_stops, starts, starts + matches.field("size").to_numpy())
        is_removed = np.maximum.accumulate(max_stops) > np.arange(len(max_stops))

        runs = np.union1d(find_run_offsets(is_removed), words.offsets)
        first_words = runs[:-1][is_removed[runs[:-1]]]
        last_words = runs[1:][is_removed[runs[:-1]]] - 1
        doc_idx = words.offsets.searchsorted(first_words, "right") - 1
        keep_mask = (
            np.ones(len(chunk.data), bool) if keep_spacing else ~chunk.is_space()
        )
        keep_mask[chunk.offsets[1:] - 1] = False
        keep_mask[
            concat_ranges(
                words.starts[first_words],
                words.stops[last_words] - words.starts[first_words],
            )
        ] = False
        if not keep_spacing:
            retained_idx = np.flatnonzero(~is_removed)
            separators = words.stops[
                retained_idx[:-1][
                    np.diff(offsets_to_segment_ids(words.offsets)[retained_idx]) == 0
                ]
            ]
            chunk.data[separators], keep_mask[separators] = ord(" "), True

        spans = [
            first_words - words.offsets[doc_idx],
            last_words + 1 - words.offsets[doc_idx],
        ]
        spans = pa.StructArray.from_arrays(spans, ["start", "stop"])
        offsets = chunk.offsets - np.flatnonzero(~keep_mask).searchsorted(chunk.offsets)
        yield {
            "doc_id": rows["doc"].field("doc_id"),
            "text": to_binary_array(chunk.data[keep_mask], offsets).view(
                pa.large_string()
            ),
            "n_words": np.diff(words.offsets),
            "n_removed": segment_sums(is_removed, words.offsets),
            "removed": pa.ListArray.from_arrays(
                doc_idx.searchsorted(np.arange(len(chunk) + 1)), spans
            ),
        }


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_spacing: bool = True
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, against the original input rather than the
    deduplicated output. Returns one row per row of ``docs``: ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed``, and the ``removed`` spans as word offsets ``[start, stop)``. With ``keep_spacing``, all whitespace
    outside those spans is preserved; otherwise the remaining words are joined by single spaces.

    Null text is treated as empty. Repeats within a document are kept, as are repeats across rows with the same id, such
    as duplicate rows. Rows with a null id are excluded from matching. Texts are never truncated, so each must fit in a
    task's memory. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = ensure_parallelism(select_text_columns(docs)).select(doc_key(), "text")
    matches_df = _matches(
        corpus.filter("doc.doc_id IS NOT NULL"),
        window,
        min(ANCHOR_WORDS, (window + 1) // 2),
    )
    doc_matches_df = stage(
        matches_df.groupBy("doc").agg(
            expr("collect_set(struct(start, size)) AS matches")
        )
    )
    schema = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {SPANS_SCHEMA}"
    return map_batches(
        prefiltered_join(corpus, doc_matches_df, "left"),
        partial(_remove_matched_words, keep_spacing=keep_spacing),
        schema,
    )
