"""Nearest-neighbour search by cosine similarity.

An index is built from training rows with ``row_id``, ``vector`` and any payload columns to return with neighbours.
Its ``with_neighbours(queries, name)`` replaces each query's ``vector`` with an array of the ``k`` nearest
training rows, each with its ``similarity``. Ties are broken by descending ``row_id``. Results with fewer than ``k``
matches are padded with zero-similarity rows in the same order, and a null vector yields an empty array.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, octet_length

from sectorwise.operators.copies import limit_duplicate_vectors
from sectorwise.runtime import ScratchFolder, materialize
from sectorwise.search.approximate import SortedSignatureIndex
from sectorwise.search.broadcast import BroadcastIndex
from sectorwise.search.compact import restore_vectors, compact_vectors
from sectorwise.search.finder import Quota
from sectorwise.search.inverted import InvertedIndex
from sectorwise.search.postings import PostingsIndex
from sectorwise.search.routed import RoutedIndex
from sectorwise.search.stored import LAYOUT_FILE, StoredIndex
from sectorwise.sources import files

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above either limit the training vectors are stored as an index instead of being broadcast.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 256 * 2**20
# Below this training row count, deduplication costs more than searching the duplicates.
MIN_ROWS_TO_DEDUPLICATE = 20_000
# Vectors averaging up to this many terms (e.g. word vectors) are stored as postings lists; longer ones are sharded.
MAX_TERMS_FOR_POSTINGS = 16

# Upper bounds on the memory used by a row's numeric fields and offsets, and by one (term id, weight) pair.
_BYTES_PER_ROW = 48
_BYTES_PER_WEIGHT = 12


class Index(Protocol):
    def with_neighbours(self, queries: DataFrame, name: str) -> DataFrame: ...

    def release(self) -> None:
        """Free the index's memory and scratch files. Call only after all dependent results have been materialized."""


@dataclass(frozen=True)
class Size:
    """Size statistics for a training set: row count, text size in bytes and number of vector weights."""

    rows: int
    text_bytes: int
    weights: int = 0

    @classmethod
    def of(cls, training: DataFrame) -> Size:
        text = concat_ws(
            "", *[name for name, dtype in training.dtypes if dtype == "string"]
        )
        weight_count = (
            F.size("vector.terms") if "vector" in training.columns else lit(0)
        )
        [totals] = training.agg(
            count("*"), F.sum(octet_length(text)), F.sum(weight_count)
        ).collect()
        return cls(*(total or 0 for total in totals))

    @property
    def in_bytes(self) -> int:
        return (
            self.rows * _BYTES_PER_ROW
            + self.text_bytes
            + self.weights * _BYTES_PER_WEIGHT
        )

    def fits_broadcast(self) -> bool:
        return self.rows <= MAX_BROADCAST_ROWS and self.in_bytes <= MAX_BROADCAST_BYTES

    def has_long_vectors(self) -> bool:
        return self.weights > MAX_TERMS_FOR_POSTINGS * self.rows


@contextmanager
def _stage_deduplicated(
    training: DataFrame, quota: Quota
) -> Iterator[tuple[DataFrame, Size]]:
    """Drop duplicate vectors beyond ``quota``, yield the staged rows and their size, and clean up on exit."""
    if quota.per_oid:
        training = limit_duplicate_vectors(training, quota.per_oid, "oid")
    scratch = ScratchFolder(training.sparkSession, "weeded")
    try:
        training = scratch.stage(limit_duplicate_vectors(training, quota.k))
        yield training, Size.of(training)
    finally:
        scratch.remove()


def exact_index(
    training: DataFrame,
    k: int,
    size: Size,
    per_oid: int | None = None,
    idf: Sequence[float] = (),
) -> Index:
    """Build a broadcast or stored exact index, depending on ``size``. All strategies return the same results.

    ``per_oid`` limits how many of a query's neighbours can share an ``oid``. For long TF-IDF vectors, passing the
    ``idf`` of each term id greatly reduces the shuffle and file sizes of a stored index.
    """
    spark = training.sparkSession
    quota = Quota(k, per_oid)
    if size.fits_broadcast():
        if size.rows < MIN_ROWS_TO_DEDUPLICATE:
            return BroadcastIndex(training, quota)
        idf = ()
    with _stage_deduplicated(compact_vectors(training, idf), quota) as (training, size):
        if size.fits_broadcast():
            return BroadcastIndex(restore_vectors(training, idf), quota)
        scratch = ScratchFolder(spark, "index")
        index = _write_index(training, size, quota, scratch.path, idf)
    index.scratch = scratch
    return index


def _write_index(
    training: DataFrame, size: Size, quota: Quota, folder: str, idf: Sequence[float]
) -> StoredIndex:
    if size.has_long_vectors():
        return RoutedIndex.write(training, quota, folder, idf=idf)
    return PostingsIndex.write(restore_vectors(training, idf), quota, folder)


def save_index(
    training: DataFrame, k: int, folder: str, idf: Sequence[float] = ()
) -> None:
    """Save an exact index that later jobs can search without rebuilding it. See :func:`exact_index` for ``idf``."""
    with _stage_deduplicated(compact_vectors(training, idf), Quota(k)) as (
        training,
        size,
    ):
        _write_index(training, size, Quota(k), folder, idf)


def load_index(spark: SparkSession, folder: str) -> Index:
    if not (layout := files.read_json(spark, files.join_path(folder, LAYOUT_FILE))):
        raise FileNotFoundError(
            f"no completely saved index in {folder}; save the model again"
        )
    return {cls.KIND: cls for cls in (PostingsIndex, RoutedIndex)}[layout["kind"]](
        spark, folder, layout
    )


def build_open_vocabulary_index(
    training: DataFrame, k: int, min_similarity: float
) -> Index:
    """Build an exact index for neighbours at or above ``min_similarity``, where the vocabulary grows with the data."""
    return InvertedIndex(
        materialize(limit_duplicate_vectors(training, k)), k, min_similarity
    )


def build_approximate_index(
    training: DataFrame, k: int, idf: Sequence[float] = ()
) -> Index:
    """Build an index that scales linearly with query and training rows but misses a few true neighbours.

    For TF-IDF vectors, passing the ``idf`` of each term id reduces shuffle size.
    """
    return SortedSignatureIndex(
        materialize(limit_duplicate_vectors(training, k)), k, idf
    )
