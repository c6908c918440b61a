"""Shared model components: preprocessed training names and a vector space for nearest-neighbour search."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sectorwise import search
from sectorwise.functions import names
from sectorwise.functions.labels import LABELS
from sectorwise.operators.tfidf import TermRule, Vocabulary
from sectorwise.runtime import materialize, ensure_parallelism
from sectorwise.sources import files

log = logging.getLogger(__name__)

# Vectors are many times larger than the names they encode, so a full input split is too big to vectorize in one task.
NAMES_PER_TASK = 65_536


def with_model_text(
    rows: DataFrame,
    name: str,
    stop_words: Sequence[str],
    style: names.NormalizationConfig,
) -> DataFrame:
    """Repartition ``rows`` for parallelism and add ``combined``, the model text built from the ``name`` column."""
    return ensure_parallelism(rows).withColumn(
        "combined", names.build_model_text(name, stop_words, style)
    )


def materialize_names(rows: DataFrame) -> tuple[DataFrame, search.Size]:
    """Materialize rows with ``combined`` text, scaling partitions to the row count, and return them with their size."""
    num_partitions = math.ceil(rows.count() / NAMES_PER_TASK)
    needs_repartition = (
        num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    )
    materialized_df = materialize(
        rows.repartition(num_partitions) if needs_repartition else rows
    )
    return materialized_df, search.Size.of(materialized_df.drop("combined"))


@dataclass(frozen=True)
class TrainingNames:
    """Training rows with precomputed ``combined`` model text, and the normalization settings used to build it."""

    rows: DataFrame
    size: search.Size
    stop_words: tuple[str, ...]
    style: names.NormalizationConfig

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        stop_words: Sequence[str],
        style: names.NormalizationConfig,
        *extra_cols: str,
    ) -> TrainingNames:
        selected_df = rows.select("row_id", "name_org", "oc_id", *LABELS, *extra_cols)
        materialized_df, size = materialize_names(
            with_model_text(selected_df, "name_org", stop_words, style)
        )
        if not size.rows:
            log.warning(
                "there are no usable training rows, so every prediction will be null"
            )
        return cls(materialized_df, size, tuple(stop_words), style)

    def with_text(self, rows: DataFrame, name: str = "name_org") -> DataFrame:
        """Add ``combined`` text to ``rows`` using the same normalization as the training data."""
        return with_model_text(rows, name, self.stop_words, self.style)

    def single_text(self, name: str | None) -> DataFrame:
        """Return a single-row DataFrame with the ``combined`` text for ``name``."""
        df = self.rows.sparkSession.range(1, numPartitions=1).select(
            lit(name).cast("string").alias("name_org")
        )
        return df.select(
            names.build_model_text("name_org", self.stop_words, self.style).alias(
                "combined"
            )
        )

    def vocabulary(self, terms: TermRule) -> Vocabulary:
        return Vocabulary.fit(self.rows, "combined", self.size.rows, terms)

    def space(
        self,
        terms: TermRule,
        k: int,
        extra_cols: Sequence[str] = (),
        exact: bool = True,
    ) -> NameVectorSpace:
        """Fit a vector space that returns the training columns in ``extra_cols`` with each neighbour."""
        vocabulary = self.vocabulary(terms)
        vectors_df = vocabulary.with_vector(self.rows, "combined").select(
            "row_id", "vector", *extra_cols
        )
        return NameVectorSpace(vocabulary, vectors_df, self.size, k, exact)


@dataclass(frozen=True)
class NameVectorSpace:
    """Training names vectorized with a single vocabulary for ``k``-nearest-neighbour search.

    ``vectors`` holds ``row_id``, ``vector`` and the columns returned with each neighbour. If ``other_oids`` is set,
    both ``vectors`` and the query rows must have an ``oid``, and neighbours with the query's ``oid`` are excluded.
    """

    vocabulary: Vocabulary
    vectors: DataFrame
    size: search.Size
    k: int
    exact: bool = True
    other_oids: bool = False
    saved_index: str | None = None

    @property
    def _size_with_weights(self) -> search.Size:
        return replace(self.size, weights=self.vocabulary.weight_count)

    @property
    def _idf_of_long_vectors(self) -> list[float]:
        """IDF weights to factor out of long vectors in the index. Empty for short vectors, where it saves little."""
        return self.vocabulary.idf if self._size_with_weights.has_long_vectors() else []

    @property
    def is_large(self) -> bool:
        """Whether the vectors are too large to broadcast as is."""
        return not self._size_with_weights.fits_broadcast()

    @cached_property
    def index(self) -> search.Index:
        """The search index, lazily loaded or built and then cached for all searches."""
        size = self._size_with_weights
        idf = self._idf_of_long_vectors
        if self.other_oids:
            # Fetch 2k neighbours, at most k per oid, so the top k remain after filtering out the query's own oid.
            return search.exact_index(
                self.vectors, 2 * self.k, size, per_oid=self.k, idf=idf
            )
        if self.saved_index:
            return search.load_index(self.vectors.sparkSession, self.saved_index)
        if not self.exact:
            return search.build_approximate_index(
                self.vectors, self.k, self.vocabulary.idf
            )
        return search.exact_index(self.vectors, self.k, size, idf=idf)

    def release(self) -> None:
        """Free the index's memory. Call only after all results that depend on it are materialized."""
        if "index" in vars(self):
            vars(self).pop("index").release()

    def with_neighbours(
        self, rows: DataFrame, text: str = "combined", name: str = "neighbours"
    ) -> DataFrame:
        """Add the neighbours of each row's ``text`` column, nearest first. Null text is not searched."""
        matched_df = self.index.with_neighbours(
            self.vocabulary.with_vector(rows, text), name
        )
        other_oid_neighbours = expr(
            f"slice(filter({name}, n -> n.oid != oid), 1, {self.k})"
        )
        return (
            matched_df.withColumn(name, other_oid_neighbours)
            if self.other_oids
            else matched_df
        )

    def look_up(self, row: DataFrame) -> DataFrame:
        """Run :meth:`with_neighbours` for a single row. A postings index reads only the pages it needs."""
        if isinstance(self.index, search.PostingsIndex) and not self.other_oids:
            return self.index.look_up(
                self.vocabulary.with_vector(row, "combined"), "neighbours"
            )
        return self.with_neighbours(row)

    @property
    def needs_saved_index(self) -> bool:
        """Whether exact search needs a saved index. Vectors small enough to broadcast are searched directly."""
        return self.exact and self.is_large

    def save_index(self, folder: str, is_wanted: bool) -> None:
        """Save the index if ``is_wanted`` is set; otherwise truncate any stale index left by a previous model."""
        if is_wanted:
            search.save_index(self.vectors, self.k, folder, self._idf_of_long_vectors)
        elif files.exists(self.vectors.sparkSession, folder):
            search.save_index(self.vectors.limit(0), self.k, folder)
