"""Count the training rows that meet a similarity threshold for each query, without materializing the pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, count, expr

from sectorwise.operators.copies import (
    join_query_results,
    deduplicate_queries,
    fingerprint,
)
from sectorwise.operators.ordering import add_global_row_number
from sectorwise.operators.skew import skew_join_many_to_many
from sectorwise.runtime import materialize, run_concurrently
from sectorwise.search.matrices import iter_overlapping_pairs
from sectorwise.search.pages import score_pages

VECTORS_PER_PAGE = 16_384

_PAGE_TOTALS_SCHEMA = "matches bigint, total double, best double, inside bigint, edges array<bigint>, _query string"


def _runs(sorted_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the start offset of each."""
    starts = np.flatnonzero(
        np.append(len(sorted_ids) > 0, sorted_ids[1:] != sorted_ids[:-1])
    )
    return sorted_ids[starts], starts


def _aggregate_page_matches(
    queries: pa.Table, page: pa.Table, threshold: float
) -> pa.Table:
    """Aggregate a page's matches per query. ``inside`` counts interior concepts; ``edges`` lists boundary concepts."""
    page = page.sort_by("oc_id")
    num_queries = len(queries)
    row_counts = page["copies"].to_numpy()
    concepts = page["oc_id"].to_numpy()
    is_edge = (concepts == concepts[0]) | (concepts == concepts[-1])
    (match_counts, score_sums, max_scores, inner_counts, edge_counts), edges = np.zeros(
        (5, num_queries)
    ), [concepts[:0]]
    for query_idx, row_idx, scores in iter_overlapping_pairs(
        queries["vector"], page["vector"]
    ):
        matched, starts = _runs(query_idx)
        max_scores[matched] = np.maximum.reduceat(scores, starts)
        is_match = scores >= threshold
        query_idx = query_idx[is_match]
        row_idx = row_idx[is_match]
        scores = scores[is_match]
        (matched, starts), concept_ids, counts = (
            _runs(query_idx),
            concepts.take(row_idx),
            row_counts.take(row_idx),
        )
        is_new_concept = np.ones(len(row_idx), bool)
        is_new_concept[1:] = concept_ids[1:] != concept_ids[:-1]
        is_new_concept[starts] = True
        edge_idx = np.flatnonzero(is_new_concept & is_edge.take(row_idx))
        match_counts[matched], score_sums[matched] = np.add.reduceat(
            counts, starts
        ), np.add.reduceat(counts * scores, starts)
        edge_counts += np.bincount(query_idx[edge_idx], minlength=num_queries)
        inner_counts[matched] = (
            np.add.reduceat(is_new_concept, starts, dtype=np.int32)
            - edge_counts[matched]
        )
        edges.append(concept_ids[edge_idx])
    totals = {
        "matches": match_counts.astype(np.int64),
        "total": score_sums,
        "best": max_scores,
        "inside": inner_counts.astype(np.int64),
        "edges": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(edge_counts)).astype(np.int32), np.concatenate(edges)
        ),
        "_query": queries["_query"],
    }
    return pa.table(totals).combine_chunks()


def compute_match_stats(
    queries: DataFrame, training: DataFrame, threshold: float
) -> DataFrame:
    """Replace each query's ``vector`` with ``match_count, concept_count, similarity_sum, best_similarity``.

    Vectors are deduplicated on both sides. Each query is joined to the pages containing any of its terms and scored
    only against those terms' postings, so cost scales with the pairs that share a term. Each page returns one row of
    partial aggregates per query. Pages are split in concept order, so concept counts are additive, except for a page's
    first and last concepts, which may span pages and are deduplicated by ID. ``threshold`` must be greater than 0.
    """
    vectors = materialize(
        training.withColumn("fingerprint", fingerprint())
        .groupBy("oc_id", "fingerprint")
        .agg(any_value("vector").alias("vector"), count("*").alias("copies"))
    )
    (numbered, _), (query_rows, distinct) = run_concurrently(
        queries.sparkSession,
        lambda: add_global_row_number(
            vectors.filter("size(vector.terms) > 0"), ["oc_id", "fingerprint"], "row_id"
        ),
        lambda: deduplicate_queries(queries),
    )
    paged = numbered.drop("fingerprint").withColumn(
        "page", expr(f"row_id DIV {VECTORS_PER_PAGE}")
    )
    term_pages = materialize(
        paged.selectExpr("page", "explode(vector.terms) AS term").distinct()
    )
    query_terms = distinct.selectExpr("_query", "explode(vector.terms) AS term")
    query_pages = materialize(
        skew_join_many_to_many(query_terms, term_pages, "term", "_query")
        .drop("term")
        .distinct()
    )

    def score(page_queries: pa.Table, page: pa.Table) -> pa.Table:
        return _aggregate_page_matches(page_queries, page, threshold)

    once_per_page = "FILTER (WHERE coalesce(position, 0) = 0)"
    totals = (
        score_pages(
            query_pages,
            distinct,
            paged.select("row_id", "page"),
            paged.drop("page"),
            score,
            _PAGE_TOTALS_SCHEMA,
        )
        .selectExpr("*", "posexplode_outer(edges) AS (position, edge)")
        .groupBy("_query")
        .agg(
            expr(f"sum(matches) {once_per_page} AS match_count"),
            expr(
                f"sum(inside) {once_per_page} + count(DISTINCT edge) AS concept_count"
            ),
            expr(f"sum(total) {once_per_page} AS similarity_sum"),
            expr("max(best) AS best_similarity"),
        )
    )
    return join_query_results(query_rows, totals).fillna(
        0, totals.drop("_query").columns
    )
