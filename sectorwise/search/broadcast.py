"""Exact nearest-neighbour search that broadcasts a small training set to avoid shuffling either side."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType

from sectorwise.operators.copies import join_query_results, deduplicate_queries
from sectorwise.runtime import estimate_size_bytes, materialize, ensure_parallelism
from sectorwise.search.finder import NeighbourFinder, Quota

# Deduplicating queries is worth a shuffle once (training rows * query bytes) reaches this threshold.
MIN_WORK_TO_DEDUPLICATE = 10**11


class BroadcastIndex:
    """Broadcasts the training vectors to every executor once and searches them in a single pass over the queries.

    Create it with :func:`sectorwise.search.exact_index`, which checks the training set size first.
    """

    def __init__(self, training: DataFrame, quota: Quota):
        arrow_table = training.toArrow()
        self._row_count = len(arrow_table)
        self._quota = quota
        self._training = training.sparkSession.sparkContext.broadcast(arrow_table)
        self._neighbour = (
            training.selectExpr("0D AS similarity", "*")
            .drop("vector")
            .schema.toNullable()
        )

    def release(self) -> None:
        self._training.destroy()

    def with_neighbours(self, queries: DataFrame, name: str) -> DataFrame:
        if self._row_count * estimate_size_bytes(queries) < MIN_WORK_TO_DEDUPLICATE:
            return self._in_one_pass(queries, name)
        all_queries, distinct_queries = deduplicate_queries(queries)
        results = materialize(
            self._in_one_pass(ensure_parallelism(distinct_queries), name)
        )
        return join_query_results(all_queries, results).withColumn(
            name, expr(f"coalesce({name}, array())")
        )

    def _in_one_pass(self, queries: DataFrame, name: str) -> DataFrame:
        training_broadcast = self._training
        quota = self._quota

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            finder = None
            for batch in batches:
                finder = finder or NeighbourFinder(training_broadcast.value, quota)
                yield batch.drop_columns("vector").append_column(
                    name, finder.nearest(batch["vector"])
                )

        passthrough_schema = StructType(
            [field for field in queries.schema if field.name != "vector"]
        )
        return queries.mapInArrow(
            search_partition, passthrough_schema.add(name, ArrayType(self._neighbour))
        )
