"""Shared code for partitioned search: training vectors are partitioned into pages, and queries are shuffled to them."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
)

from sectorwise.functions.expressions import array_literal_sql
from sectorwise.operators.copies import join_query_results, deduplicate_queries
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import materialize, get_task_count
from sectorwise.search.compact import restore_arrow_vectors, compact_vectors
from sectorwise.search.matrices import iter_similarities

# A page read by more queries than this is replicated, and its queries are salted across the replicas.
QUERIES_PER_COPY = 4096
# Tasks sort vectors uncompressed, so shuffle size understates memory use. Size tasks by vector count instead.
VECTORS_PER_TASK = 131_072


def score_pages(
    query_pages: DataFrame,
    queries: DataFrame,
    postings: DataFrame,
    training: DataFrame,
    score_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each page with the queries that read it, and call ``score_func(queries, page)``.

    ``query_pages`` maps ``_query`` to ``page``, and ``postings`` maps ``row_id`` to ``page``. Routing is computed
    on these narrow tables, and the vectors are joined last. Both inputs to a call are non-empty and bounded in
    size, even for hot pages. Pages with no queries are not shuffled. Both narrow tables are counted eagerly, so
    they should be materialized.
    """
    min_tasks = get_task_count(query_pages.sparkSession)
    num_tasks = max(
        min_tasks,
        math.ceil(
            query_pages.select("page").union(postings.select("page")).count()
            / VECTORS_PER_TASK
        ),
    )
    replica_counts = query_pages.groupBy("page").agg(
        expr(f"ceil(count(*) / {QUERIES_PER_COPY}) AS page_copies")
    )
    salted_queries = skew_join(
        query_pages, replica_counts, "page", "inner", row_id="_query"
    ).selectExpr("_query", "page", "pmod(xxhash64(_query), page_copies) AS page_copy")
    replicated_postings = postings.join(replica_counts, "page").selectExpr(
        "row_id", "page", "explode(sequence(0L, page_copies - 1)) AS page_copy"
    )

    def group_by_page(routes: DataFrame, vectors: DataFrame, join_key: str):
        assignments = routes.selectExpr(join_key, "struct(page, page_copy) AS place")
        if num_tasks > min_tasks:
            assignments = assignments.repartition(num_tasks, join_key)
            vectors = vectors.repartition(num_tasks, join_key)
        return (
            assignments.join(vectors.hint("merge"), join_key)
            .repartition(num_tasks, "place")
            .groupBy("place")
        )

    def score_unless_empty(query_batch: pa.Table, page: pa.Table) -> pa.Table:
        return (
            score_func(query_batch, page)
            if len(query_batch) and len(page)
            else pa.table({})
        )

    cogrouped = group_by_page(salted_queries, queries, "_query").cogroup(
        group_by_page(replicated_postings, training, "row_id")
    )
    return cogrouped.applyInArrow(score_unless_empty, schema)


def _restore_vector_column(rows: pa.Table, idf: np.ndarray) -> pa.Table:
    return rows.drop_columns("vector").append_column(
        "vector", restore_arrow_vectors(rows["vector"], idf)
    )


def _top_k_on_page(queries: pa.Table, page: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` page rows that share a term with it and meet its ``to_beat`` threshold, if set."""
    thresholds = (
        queries["to_beat"].fill_null(0).to_numpy()
        if "to_beat" in queries.column_names
        else 0
    )
    row_ids, tie_break_order = (
        column[::-1] for column in np.unique(page["row_id"], return_index=True)
    )
    scores = np.vstack(
        list(iter_similarities(queries["vector"], page["vector"].take(tie_break_order)))
    )
    results = []
    for _ in range(k):
        best_idx = scores.argmax(axis=1)
        best_scores = scores[np.arange(len(scores)), best_idx]
        query_idx = np.flatnonzero((best_scores > 0) & (best_scores >= thresholds))
        matches = {
            "row_id": row_ids[best_idx[query_idx]],
            "similarity": scores[query_idx, best_idx[query_idx]],
        }
        results.append(
            pa.table({"_query": queries["_query"].take(query_idx), **matches})
        )
        scores[query_idx, best_idx[query_idx]] = 0
    return pa.concat_tables(results).combine_chunks()


class PagedIndex(ABC):
    """Base class for search over partitioned training rows. Subclasses route queries to pages.

    If ``idf`` is given for every term id, TF-IDF vectors are compacted to reduce shuffle size.
    """

    def __init__(self, training: DataFrame, k: int, idf: Sequence[float] = ()):
        self.training = training
        self.k = k
        self._idf = idf
        self._fill_rows = [
            row.row_id
            for row in training.select("row_id").orderBy(desc("row_id")).take(k)
        ]

    @abstractmethod
    def _matches(self, queries: DataFrame) -> DataFrame:
        """Return candidate ``_query, row_id, similarity`` rows for distinct query vectors. Pairs may be duplicated."""

    def release(self) -> None:
        """Do nothing, since a partitioned index holds no data in memory."""

    def with_neighbours(self, queries: DataFrame, name: str) -> DataFrame:
        rows, keyed_queries = deduplicate_queries(queries)
        # Use a numeric surrogate key, since the long key would dominate the narrow routing and match rows.
        queries_with_ids = materialize(
            keyed_queries.selectExpr(
                "_query AS _key", "monotonically_increasing_id() AS _query", "vector"
            )
        )
        distinct_queries = queries_with_ids.drop("_key")
        fallback_matches = distinct_queries.selectExpr(
            "_query",
            f"explode({array_literal_sql(self._fill_rows, 'bigint')}) AS row_id",
            "0D AS similarity",
        )
        top_k = materialize(
            self._best(self._matches(distinct_queries).unionByName(fallback_matches))
        )
        metadata = self.training.drop("vector")
        neighbour = struct("similarity", "row_id", *metadata.drop("row_id").columns)
        neighbour_lists = (
            skew_join(top_k, metadata, "row_id", "inner", row_id="_query")
            .groupBy("_query")
            .agg(sort_array(collect_list(neighbour), asc=False).alias(name))
            .join(queries_with_ids, "_query")
            .select(col("_key").alias("_query"), name)
        )
        return join_query_results(rows, neighbour_lists).withColumn(
            name, expr(f"coalesce({name}, array())")
        )

    def _read(
        self, query_pages: DataFrame, queries: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Return each query's top ``k`` matches on every page that it reads."""
        k = self.k
        idf = np.array(self._idf)
        training = self.training.select("row_id", "vector")
        queries = compact_vectors(queries, self._idf)
        training = compact_vectors(training, self._idf)

        def score_page(query_batch: pa.Table, page: pa.Table) -> pa.Table:
            if len(idf):
                query_batch = _restore_vector_column(query_batch, idf)
                page = _restore_vector_column(page, idf)
            return _top_k_on_page(query_batch, page, k)

        schema = "_query bigint, row_id bigint, similarity double"
        return score_pages(query_pages, queries, postings, training, score_page, schema)

    def _best(self, matches: DataFrame) -> DataFrame:
        """Deduplicate matches and return the top ``k`` per query, with their rank in ``place``."""
        rank_window = Window.partitionBy("_query").orderBy(
            desc("similarity"), desc("row_id")
        )
        by_query = matches.repartition("_query")
        distinct_pairs = by_query.groupBy("_query", "row_id").agg(
            F.max("similarity").alias("similarity")
        )
        return distinct_pairs.withColumn(
            "place", row_number().over(rank_window)
        ).filter(f"place <= {self.k}")
