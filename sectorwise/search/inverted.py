"""Exact neighbour search for short vectors over a vocabulary of any size: an inverted index with prefix filtering.

Vectors list their terms from least to most frequent. A vector's *tail norm* at a term is the L2 norm of the suffix
starting at that term. Two vectors do not overlap before their rarest shared term, so their similarity is at most
the product of their tail norms there (the L2 prefix bound; Anastasiu and Karypis, ICDE 2014).

Posting lists are ordered by descending tail norm, concatenated and split into equal-sized pages, so a frequent
term spans many pages and rare terms share one. A query reads only the pages whose upper bound can still reach its
k-th best similarity. Frequent terms come last and have small tail norms, so their long posting lists are mostly
pruned without missing any neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sectorwise.operators.ordering import with_preceding_aggregates
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import materialize, stage, get_task_count
from sectorwise.search.pages import PagedIndex

POSTINGS_PER_PAGE = 512
# Postings are only bucketed by tail norm into this many bands, which requires counts but avoids a sort.
BANDS = 16
# Each pass finds all neighbours at or above its threshold for the queries that earlier passes left unresolved.
SIMILARITY_THRESHOLDS = (0.7, 0.35)
# Prevents rounding error from pruning a pair that ties with the k-th neighbour.
BOUND_TOLERANCE = 1e-8


def _explode_tail_norms(vectors: DataFrame, key: str) -> DataFrame:
    """Return one row per vector and term, with the tail norm at that term in ``tail``."""
    other_cols = vectors.drop("vector").columns
    tail_norm_sql = (
        f"sqrt(sum(weight * weight) OVER (PARTITION BY {key} ORDER BY term DESC))"
    )
    return (
        vectors.repartition(get_task_count(vectors.sparkSession), key)
        .selectExpr(
            *other_cols,
            "inline(arrays_zip(vector.terms, vector.weights)) AS (term, weight)",
        )
        .selectExpr(*other_cols, "term", f"{tail_norm_sql} AS tail")
    )


def _band_sql(tail_norm_sql: str) -> str:
    """Return SQL for a tail norm's band: 0 for the largest norms, negative above 1, which no vector reaches."""
    return f"int(least(floor((1 - least({tail_norm_sql}, 2)) * {BANDS}), {BANDS - 1}))"


def _page_range_sql(threshold: str | float) -> tuple[str, str]:
    """Return SQL for a term's first and last page that can reach ``threshold``. The last is null if none can."""
    min_tail_norm_sql = f"(double({threshold}) - {BOUND_TOLERANCE}) / tail"
    end_sql = f"starts[greatest({_band_sql(min_tail_norm_sql)} + 1, 0)]"
    return (
        f"starts[0] DIV {POSTINGS_PER_PAGE}",
        f"(nullif({end_sql}, starts[0]) - 1) DIV {POSTINGS_PER_PAGE}",
    )


def _directory(postings: DataFrame) -> DataFrame:
    """Return each term's band start offsets, followed by the end offset of its posting list."""
    band_offsets_sql = ", ".join(
        f"count_if(band < {band})" for band in range(BANDS + 1)
    )
    terms = postings.groupBy("term").agg(
        expr(f"array({band_offsets_sql}) AS starts"), count("*").alias("size")
    )
    term_offsets = with_preceding_aggregates(terms, [], "term", base=(F.sum, "size"))
    return stage(
        term_offsets.selectExpr(
            "term", "transform(starts, start -> start + coalesce(base, 0)) AS starts"
        )
    )


class InvertedIndex(PagedIndex):
    """An inverted index that is exact at or above ``min_similarity``. Less similar neighbours may be missed."""

    def __init__(self, training: DataFrame, k: int, min_similarity: float = 0.0):
        super().__init__(training, k)
        self._floors = [
            *(
                threshold
                for threshold in SIMILARITY_THRESHOLDS
                if threshold > min_similarity
            ),
            min_similarity,
        ]
        tail_norms = _explode_tail_norms(training.select("row_id", "vector"), "row_id")
        banded = materialize(
            tail_norms.selectExpr(
                "row_id", "term", f"greatest({_band_sql('tail')}, 0) AS band"
            )
        )
        self._directory = _directory(banded)
        position_sql = (
            "starts[band] + pmod(xxhash64(row_id), starts[band + 1] - starts[band])"
        )
        self._postings = materialize(
            skew_join(banded, self._directory, "term", "inner")
            .selectExpr("row_id", f"({position_sql}) DIV {POSTINGS_PER_PAGE} AS page")
            .distinct()
        )

    def _matches(self, queries: DataFrame) -> DataFrame:
        top_k = queries.limit(0).selectExpr(
            "_query", "0L AS row_id", "0D AS similarity", "0 AS place"
        )
        prev_threshold = 2.0
        for threshold in self._floors:
            kth_scores = top_k.filter(f"place = {self.k}").selectExpr(
                "_query", "similarity AS to_beat"
            )
            unresolved = queries.join(kth_scores, "_query", "left").filter(
                f"coalesce(to_beat, 0) < {prev_threshold}"
            )
            query_pages = materialize(
                self._unread_pages(
                    unresolved, f"greatest(to_beat, {threshold})", prev_threshold
                )
            )
            new_matches = self._read(query_pages, unresolved, self._postings)
            top_k = materialize(
                self._best(new_matches.unionByName(top_k.drop("place")))
            )
            prev_threshold = threshold
        return top_k.drop("place")

    def _unread_pages(
        self, queries: DataFrame, threshold: str, prev_threshold: float
    ) -> DataFrame:
        """Return each query's pages that can reach ``threshold``, excluding those read for ``prev_threshold``."""
        first_page_sql, last_page_sql = _page_range_sql(threshold)
        _, last_read_sql = _page_range_sql(prev_threshold)
        return (
            skew_join(
                _explode_tail_norms(queries, "_query"),
                self._directory,
                "term",
                "inner",
                row_id="_query",
            )
            .selectExpr(
                "_query",
                f"{last_read_sql} AS last_read",
                f"explode(sequence({first_page_sql}, {last_page_sql})) AS page",
            )
            .groupBy("_query", "page")
            .agg(expr("count_if(page <= last_read) AS times_read"))
            .filter("times_read = 0")
            .drop("times_read")
        )
