"""Exact search over many long vectors, pruning shards that cannot improve a query's top k.

Training rows are clustered into a tree whose leaves are shards. A node's ``ceiling`` holds the maximum weight of each
term across its rows, which gives an upper bound on their similarities. It is stored in the parent node's directory.

A query first follows the nearest centroids to its home shard and finds its top matches there. It then traverses the
tree again, visiting every node whose upper bound reaches its current k-th score. A low score would prune almost
nothing, so it searches for close matches first and lowers the threshold only if it still needs more.

The number of shards a query needs grows with the index, so queries are never replicated per shard. Spark shuffles them
once, by home shard, which co-locates similar queries. Each task traverses the tree with a bounded batch of queries,
loading one node at a time, and returns only their final neighbours. A small query set reads only a little of the index.

Vectors are shuffled and stored in the :mod:`sectorwise.search.compact` format, and tasks restore their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorwise.runtime import (
    COMPACT_PARQUET_OPTIONS,
    ScratchFolder,
    materialize,
    run_concurrently,
)
from sectorwise.search.clusters import (
    ROOT,
    VECTOR_SCHEMA,
    compute_dot_products,
    task_count_for,
    assign_leaf_nodes,
)
from sectorwise.search.compact import idf_sql, restore_arrow_vectors, compact_vectors
from sectorwise.search.finder import Quota
from sectorwise.search.shard import (
    can_reach_similarity,
    split_into_blocks,
    search_shard,
    upper_bounds,
)
from sectorwise.search.stored import DIRECTORY, ENTRIES, StoredIndex, select_top_matches
from sectorwise.sources import files
from sectorwise.sources.task_files import locate

SHARD_ROWS = 16_384
# Each traversal finds all neighbours down to its threshold, for queries that earlier traversals left incomplete.
SIMILARITY_THRESHOLDS = (0.55, 0.0)

# Target size of a task's query batch, including both vectors and neighbour lists.
BATCH_BYTES = 32 * 2**20
QUERIES_PER_TASK = 32_768

_BYTES_PER_NEIGHBOUR = 128
_QUERIES_PER_SHARD_SEARCH = 4096


def _blocks(assigned: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Split each shard with :func:`sectorwise.search.shard.split_into_blocks` and tag the blocks with its ``node``."""
    member_schema = assigned.drop("node", "draw").schema
    cells_ddl = f"cells array<{VECTOR_SCHEMA}>, sizes array<int>, members array<{member_schema.simpleString()}>"
    schema = StructType.fromDDL(f"ceiling {VECTOR_SCHEMA}, {cells_ddl}, node string")

    def split_shard(rows: pa.Table) -> pa.Table:
        blocks = split_into_blocks(
            rows.sort_by("draw")
            .select(member_schema.names)
            .to_struct_array()
            .combine_chunks(),
            idf,
        )
        return (
            blocks.append_column("node", rows["node"][: len(blocks)])
            .cast(to_arrow_schema(schema))
            .combine_chunks()
        )

    return (
        assigned.repartition(task_count_for(assigned), "node")
        .groupBy("node")
        .applyInArrow(split_shard, schema)
    )


def _build_directories(assigned: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Return one row per non-root node (``child``), with its parent ``node``, ``ceiling`` and ``centre``."""
    aggregations = [F.max("highest").alias("highest"), F.sum("total").alias("total")]
    weighted = [
        f"{column} * {idf_sql('term', idf)} AS {column}"
        for column in ("highest", "total")
    ]
    ancestors = "transform(sequence(1, size(split(node, '[.]'))), depth -> substring_index(node, '.', depth))"
    return (
        assigned.selectExpr(
            "node",
            "inline(arrays_zip(vector.terms, vector.weights)) AS (term, highest)",
        )
        .withColumn("total", col("highest"))
        .groupBy("node", "term")
        .agg(*aggregations)
        .selectExpr("node", "int(term) AS term", *weighted)
        .withColumn("child", expr(f"explode(array_remove({ancestors}, '{ROOT}'))"))
        .groupBy("child", expr("child = node AS is_shard"), "term")
        .agg(*aggregations)
        .groupBy("child", "is_shard")
        .agg(
            expr("sort_array(collect_list(struct(term, highest, total))) AS pool"),
            expr("sqrt(sum(total * total)) AS norm"),
        )
        .selectExpr(
            "regexp_replace(child, '[.][0-9]+$', '') AS node",
            "child",
            "is_shard",
            "struct(pool.term AS terms, pool.highest AS weights) AS ceiling",
            "struct(pool.term AS terms, transform(pool.total, total -> total / norm) AS weights) AS centre",
        )
        .repartition("node")
        .sortWithinPartitions("node", "child")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches to amortize each shard read over many queries."""
    buffer, size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            size := size + batch.nbytes + len(batch) * k * _BYTES_PER_NEIGHBOUR
        ) >= BATCH_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, size = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


class _TreeTraversal:
    """Traversal of the stored tree for one batch of queries, tracking each query's top matches so far."""

    def __init__(
        self,
        folder: str,
        queries: pa.RecordBatch,
        quota: Quota,
        idf: Sequence[float] = (),
    ):
        (self.system, self.path), self.queries, self.quota, self.idf = (
            locate(folder),
            queries,
            quota,
            idf,
        )
        self.vectors = restore_arrow_vectors(queries["vector"], idf)
        self.best = []
        self.reached = np.zeros(len(queries))
        self.pairs = self.visits = 0

    def _read(self, table: str, node: str) -> pa.Table:
        return pq.read_table(
            f"{self.path}/{table}/node={node}",
            filesystem=self.system,
            use_threads=False,
        )

    def shards(
        self, query_idx: np.ndarray, threshold: float | None, node: str = ROOT
    ) -> Iterator[tuple[str, np.ndarray]]:
        """Yield ``(shard, query indices)``, pruning at ``threshold``, or routing to home shards if it is None."""
        if not len(query_idx):
            return
        children = self._read(DIRECTORY, node)
        self.pairs += len(query_idx) * len(children)
        if threshold is None:
            nearest = compute_dot_products(
                self.vectors.take(query_idx), children["centre"].combine_chunks()
            ).argmax(axis=1)
        else:
            bounds = upper_bounds(
                self.vectors.take(query_idx), children["ceiling"].combine_chunks()
            )
        for i, child in enumerate(children["child"].to_pylist()):
            if threshold is None:
                routed_idx = query_idx[nearest == i]
            else:
                routed_idx = query_idx[
                    can_reach_similarity(
                        bounds[:, [i]], np.maximum(self.reached[query_idx], threshold)
                    )[:, 0]
                ]
            if not children["is_shard"][i].as_py():
                yield from self.shards(routed_idx, threshold, child)
            elif len(routed_idx):
                yield child, routed_idx

    def search(
        self, shard: str, query_idx: np.ndarray, threshold: float, prev_threshold: float
    ) -> None:
        if not len(query_idx):
            return
        blocks = self._read(ENTRIES, shard)
        for chunk in np.array_split(
            query_idx, math.ceil(len(query_idx) / _QUERIES_PER_SHARD_SEARCH)
        ):
            queries = {
                "_query": chunk,
                "vector": self.vectors.take(chunk),
                "reached": self.reached[chunk],
            }
            matches, num_pairs = search_shard(
                pa.record_batch(queries),
                blocks,
                self.quota,
                threshold,
                prev_threshold,
                self.idf,
            )
            self.pairs, self.visits = self.pairs + int(num_pairs), self.visits + len(
                chunk
            )
            self._keep_best(matches)

    def _keep_best(self, matches: pa.RecordBatch) -> None:
        if len(matches):
            candidates = pa.Table.from_batches([*self.best, matches])
            query_idx = candidates["_query"].to_numpy()
            scores = candidates["similarity"].to_numpy()
            selected = self.quota.choose(
                query_idx, scores, candidates, np.arange(len(candidates))
            )
            self.best = candidates.take(selected).to_batches()
            self.reached = self.quota.reached(
                query_idx[selected], scores[selected], len(self.queries)
            )

    def neighbours(self, thresholds: tuple[float, ...]) -> list[pa.RecordBatch]:
        """Search each query's ``home`` shard, then the other shards in one traversal per threshold."""
        home_shards = self.queries["home"].to_numpy(zero_copy_only=False)
        prev_threshold = math.inf
        for home_shard in np.unique(home_shards):
            self.search(
                home_shard,
                np.flatnonzero(home_shards == home_shard),
                0.0,
                prev_threshold,
            )
        for threshold in thresholds:
            for shard, query_idx in self.shards(
                np.flatnonzero(self.reached < prev_threshold), threshold
            ):
                self.search(
                    shard,
                    query_idx[home_shards[query_idx] != shard],
                    threshold,
                    prev_threshold,
                )
            prev_threshold = threshold
        return [
            batch.set_column(0, "_query", self.queries["_query"].take(batch["_query"]))
            for batch in self.best
        ]


class RoutedIndex(StoredIndex):
    """Tree index. ``pairs`` counts dot products with ceilings, centroids and rows; ``visits`` counts shard visits."""

    KIND = "routed"

    def __init__(self, spark: SparkSession, folder: str, layout: dict[str, Any]):
        super().__init__(spark, folder, layout)
        self.idf = layout.get("idf", ())
        self.pairs = spark.sparkContext.accumulator(0)
        self.visits = spark.sparkContext.accumulator(0)

    @classmethod
    def _write_tables(
        cls, training: DataFrame, folder: str, idf: Sequence[float] = ()
    ) -> dict[str, Any]:
        """Write the shards and directories. If ``idf`` is given, the vectors must not already be IDF-weighted."""

        def write(nodes: DataFrame, table: str) -> None:
            writer = nodes.write.mode("overwrite").options(
                partitionOverwriteMode="static", **COMPACT_PARQUET_OPTIONS
            )
            writer.partitionBy("node").parquet(files.join_path(folder, table))

        scratch = ScratchFolder(training.sparkSession, "levels")
        assigned, depth = assign_leaf_nodes(training, SHARD_ROWS, scratch, idf)
        writes = partial(write, _blocks(assigned, idf), ENTRIES), partial(
            write, _build_directories(assigned, idf), DIRECTORY
        )
        run_concurrently(training.sparkSession, *writes)
        layout = {"depth": depth, "is_empty": assigned.isEmpty(), "idf": list(idf)}
        scratch.remove()
        return layout

    def with_neighbours(self, queries: DataFrame, name: str) -> DataFrame:
        return super().with_neighbours(compact_vectors(queries, self.idf), name)

    def _matches(self, queries: DataFrame, scratch: ScratchFolder) -> DataFrame:
        folder = files.to_qualified_uri(self.spark, self.folder)
        depth = self.layout["depth"]
        quota = self.quota
        idf = np.array(self.idf)
        pairs = self.pairs
        visits = self.visits

        def assign_home_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                traversal = _TreeTraversal(folder, batch, quota, idf)
                home_shards = np.full(len(batch), ROOT, object)
                for shard, query_idx in (
                    traversal.shards(np.arange(len(batch)), None) if depth else ()
                ):
                    home_shards[query_idx] = shard
                pairs.add(traversal.pairs)
                yield batch.append_column("home", pa.array(home_shards, pa.string()))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches, quota.k):
                traversal = _TreeTraversal(folder, batch, quota, idf)
                yield from traversal.neighbours(SIMILARITY_THRESHOLDS if depth else ())
                pairs.add(traversal.pairs)
                visits.add(traversal.visits)

        non_empty = queries.where(
            "false" if self.layout["is_empty"] else "size(vector.terms) > 0"
        )
        routed = scratch.stage(
            non_empty.mapInArrow(
                assign_home_shards, non_empty.schema.toNullable().add("home", "string")
            )
        )
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(routed.count() / QUERIES_PER_TASK),
        )
        partitioned = routed.repartitionByRange(
            num_tasks, "home", "_query"
        ).sortWithinPartitions("home")
        matches = partitioned.mapInArrow(
            search, StructType([routed.schema["_query"], *self.neighbour]).toNullable()
        )
        return select_top_matches(materialize(matches), quota)
