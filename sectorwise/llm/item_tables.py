"""Count text items, such as words or byte n-grams, and sum their weights from a lookup table.

The lookup table grows with the corpus and its keys are heavily skewed. The most frequent items, up to a fixed limit,
are therefore broadcast and summed map-side. Only rare items are shuffled to join the rest of the table, which has no
hot keys. The sums do not depend on the broadcast threshold, and texts are never shuffled.

Multiple item types share one counting pass and one summing pass. Their key spaces must be disjoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, xxhash64

from sectorwise.llm.chunks import Chunk, find_run_offsets, segment_sums
from sectorwise.llm.corpus import text_hash, select_text_columns
from sectorwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from sectorwise.runtime import ensure_parallelism

MAX_BROADCAST_ITEMS = 1_500_000
# Below this count, shuffling an item's occurrences is cheaper than broadcasting it to every executor.
MIN_BROADCAST_COUNT = 4

# Returns a chunk's items as 64-bit integers, and the offsets that delimit each text's items.
ItemExtractor = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]

_TALLY_ITEMS = 1 << 20


class WeightSpec(NamedTuple):
    """An item extractor (``items``), its output count column (``number``), and the ``weights`` columns to sum.

    ``table`` must be materialized, and include ``item`` and ``seen`` from :func:`count_items` for the scored documents.
    """

    items: ItemExtractor
    number: str
    table: DataFrame
    weights: Sequence[str]


class _ItemCounter:
    """An item counter backed by sorted runs that are merged periodically."""

    def __init__(self):
        self._runs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        self._size = 0

    def add(self, items: np.ndarray) -> bool:
        """Count the items and return whether the counter is full and should be flushed."""
        self._runs.append(np.unique(items, return_counts=True))
        self._size += len(self._runs[-1][0])
        if self._size < 2 * _TALLY_ITEMS:
            return False
        self._runs = [self.merged()]
        self._size = len(self._runs[0][0])
        return self._size > _TALLY_ITEMS

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        items, counts = map(np.concatenate, zip(*self._runs))
        order = np.argsort(items, kind="stable")
        run_offsets = find_run_offsets(items := items[order])
        return items[run_offsets[:-1]], segment_sums(counts[order], run_offsets)


def count_items(
    docs: DataFrame, extractors: Sequence[ItemExtractor], is_training: Column
) -> DataFrame:
    """Count the occurrences of each ``item`` in all texts (``seen``) and in training texts (``learned``)."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counters = {True: _ItemCounter(), False: _ItemCounter()}

        def flush(training: bool) -> Columns:
            (unique_items, counts), counters[training] = (
                counters[training].merged(),
                _ItemCounter(),
            )
            return {"item": unique_items, "seen": counts, "learned": counts * training}

        for rows, chunk in iter_text_chunks(batches):
            for items, offsets in (extractor(chunk) for extractor in extractors):
                training_mask = np.repeat(
                    rows["is_training"].to_numpy(zero_copy_only=False), np.diff(offsets)
                )
                yield from (
                    flush(training)
                    for training in (True, False)
                    if counters[training].add(items[training_mask == training])
                )
        yield from map(flush, (True, False))

    flagged_docs = select_text_columns(
        docs, coalesce(is_training, lit(False)).alias("is_training")
    ).drop("doc_id")
    partial_counts = map_batches(
        ensure_parallelism(flagged_docs),
        count_partition,
        "item bigint, seen bigint, learned bigint",
    )
    return partial_counts.groupBy("item").agg(
        F.sum("seen").alias("seen"), F.sum("learned").alias("learned")
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    """Return the minimum count for broadcasting: a power of two that selects at most ``MAX_BROADCAST_ITEMS`` items."""
    total_items = 0
    for exponent, num_items in sorted(
        table.groupBy(length(F.bin("seen"))).count().collect(), reverse=True
    ):
        if (total_items := total_items + num_items) > MAX_BROADCAST_ITEMS:
            return max(2**exponent, MIN_BROADCAST_COUNT)
    return MIN_BROADCAST_COUNT


def _split_by_frequency(
    weighing: WeightSpec,
) -> tuple[tuple[pd.Index, list[np.ndarray]], DataFrame]:
    """Split the weight table into an in-memory lookup of frequent items and a DataFrame of rare items."""
    table = weighing.table
    is_frequent = col("seen") >= _get_broadcast_threshold(weighing.table)
    frequent_df, rare_df = (
        table.where(condition).select("item", *weighing.weights)
        for condition in (is_frequent, ~is_frequent)
    )
    items, *weights = (column.to_numpy() for column in frequent_df.toArrow().columns)
    # The index returns -1 for missing items, so append a zero weight at that position.
    return (pd.Index(items), [np.append(column, 0.0) for column in weights]), rare_df


def sum_weights(docs: DataFrame, *specs: WeightSpec) -> DataFrame:
    """Return ``doc_id, text_hash, copies`` per distinct document, with the item count and weight sums for each spec."""
    frequent_lookups, rare_tables = zip(*map(_split_by_frequency, specs))
    extractor_lookups = [
        (spec.items, docs.sparkSession.sparkContext.broadcast(lookup))
        for spec, lookup in zip(specs, frequent_lookups)
    ]
    count_cols = [spec.number for spec in specs]
    weight_cols = [name for spec in specs for name in spec.weights]

    def look_up_weights(batches: Batches) -> Iterator[Columns]:
        """For each text, yield one row of frequent-item sums and one row per rare item with its count in ``times``."""
        for rows, chunk in iter_text_chunks(batches):
            keys, item_counts, weight_sums = (
                {name: rows[name] for name in ("doc_id", "text_hash")},
                [],
                [],
            )
            for extractor, lookup in extractor_lookups:
                (items, offsets), (index, columns) = extractor(chunk), lookup.value
                positions = index.get_indexer(items)
                item_counts.append(np.diff(offsets))
                weight_sums += [
                    segment_sums(column.take(positions), offsets, float)
                    for column in columns
                ]
                if len(rare_indices := np.flatnonzero(positions < 0)):
                    unique_items, inverse = np.unique(
                        items[rare_indices], return_inverse=True
                    )
                    pairs, pair_counts = np.unique(
                        offsets.searchsorted(rare_indices, "right") - 1 << 32 | inverse,
                        return_counts=True,
                    )
                    pair_keys = {
                        name: key.take(pairs >> 32) for name, key in keys.items()
                    }
                    yield {
                        **pair_keys,
                        "item": unique_items[pairs & 0xFFFFFFFF],
                        "times": pair_counts,
                        "head": pa.nulls(len(pairs)),
                    }
            partial_sums = pa.StructArray.from_arrays(
                [*item_counts, *weight_sums], [*count_cols, *weight_cols]
            )
            yield {
                **keys,
                "head": partial_sums,
                **dict.fromkeys(["item", "times"], pa.nulls(len(rows))),
            }

    fields = ", ".join(
        [
            *(f"{name}: bigint" for name in count_cols),
            *(f"{name}: double" for name in weight_cols),
        ]
    )
    schema = f"doc_id bigint, text_hash bigint, item bigint, times int, head struct<{fields}>"
    agg_exprs = [
        *(F.max(f"head.{name}").alias(name) for name in count_cols),
        *(
            expr(f"sum(coalesce(head.{name}, times * {name})) / count(head) AS {name}")
            for name in weight_cols
        ),
    ]
    return (
        map_batches(
            ensure_parallelism(select_text_columns(docs, text_hash())),
            look_up_weights,
            schema,
        )
        # Pre-aggregated rows only pass through the join. Salt their null join key to avoid skew.
        .withColumn("item", coalesce("item", xxhash64("doc_id", "text_hash")))
        .join(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                rare_tables,
            ),
            "item",
            "left",
        )
        .groupBy("doc_id", "text_hash")
        .agg(count("head").alias("copies"), *agg_exprs)
    )
