"""Approximate nearest-neighbour search that scales linearly with the number of queries and training rows.

A vector's signature is a small random sample of its terms, drawn in proportion to their squared weights. All vectors
use the same random seeds, so similar vectors tend to share a signature prefix and end up close together when sorted
by signature (LSH Forest; Bawa, Condie and Ganesan, WWW 2005). The sorted training vectors are split into fixed-size
pages, and each query is scored against the page at its sort position. This is repeated for several independent
draws. Unlike hash buckets, pages don't become skewed when many names are similar.

The returned similarities are exact; only candidate selection is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from sectorwise.operators.ordering import with_running_count
from sectorwise.runtime import materialize
from sectorwise.search.matrices import entries
from sectorwise.search.pages import PagedIndex

DRAWS = 8
SIGNATURE_TERMS = 8
VECTORS_PER_PAGE = 512


def _compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each non-empty ``vector`` with one ``signature`` per draw: the draw index, then the sampled term ids."""
    for batch in batches:
        vectors = entries(batch["vector"])
        row_offsets = np.searchsorted(vectors.rows, np.arange(vectors.size))
        terms = vectors.terms.astype(np.int64)
        inv_sq_weights = (vectors.weights**-2).astype(np.float32)
        for draw in range(DRAWS):
            keys = np.full((vectors.size, 1 + SIGNATURE_TERMS), draw, ">u4")
            for slot in range(SIGNATURE_TERMS):
                # Weighted sampling: select the term with the smallest scaled exponential variate.
                # Positive floats sort in the same order as their bit patterns.
                variates = np.random.default_rng([draw, slot]).standard_exponential(
                    terms.max() + 1, np.float32
                )
                packed_terms = (variates.take(terms) * inv_sq_weights).view(
                    np.int32
                ).astype(np.int64) << 32 | terms
                keys[:, 1 + slot] = (
                    np.minimum.reduceat(packed_terms, row_offsets) & 0xFFFFFFFF
                )
            yield batch.drop_columns("vector").append_column(
                "signature", pa.array([key.tobytes() for key in keys])
            )


class SortedSignatureIndex(PagedIndex):
    def _matches(self, queries: DataFrame) -> DataFrame:
        all_vectors = self.training.select("row_id", "vector").unionByName(
            queries, allowMissingColumns=True
        )
        non_empty_df = all_vectors.filter("size(vector.terms) > 0").withColumn(
            "whole", xxhash64("vector")
        )
        signatures = materialize(
            non_empty_df.mapInArrow(
                _compute_signatures,
                "row_id long, _query long, whole long, signature binary",
            )
        )

        # Using the full vector hash as the second sort key places a query directly before identical training vectors.
        sort_keys = ["signature", "whole", "row_id", "_query"]
        ranked_df = with_running_count(
            signatures, sort_keys, expr("row_id IS NOT NULL"), "passed"
        )
        sorted_pages = ranked_df.selectExpr(
            "row_id", "_query", f"passed DIV {VECTORS_PER_PAGE} AS page"
        )

        # Rows used to pad short results may share terms with a query, so every query scores them on a separate page.
        padding_page = all_vectors.filter(
            col("_query").isNotNull() | col("row_id").isin(self._fill_rows)
        )
        page_assignments = materialize(
            sorted_pages.union(padding_page.selectExpr("row_id", "_query", "-1L"))
        )
        query_pages = page_assignments.filter("_query IS NOT NULL").select(
            "_query", "page"
        )
        return self._read(
            query_pages,
            queries,
            page_assignments.filter("row_id IS NOT NULL").select("row_id", "page"),
        )
