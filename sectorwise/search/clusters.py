"""Hierarchical clustering of training rows: spherical k-means, applied top-down until every node is small.

A node is identified by its path from the root, such as ``r.3.17``. Centroids are fitted on a bounded sample of a node,
and its rows are then assigned in bounded partitions, so no task loads an entire large node. Cluster quality only
affects performance: the search is exact for any tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from sectorwise.functions.votes import DECIMALS
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import ScratchFolder, get_task_count
from sectorwise.search.compact import restore_arrow_vectors
from sectorwise.search.matrices import SparseEntries, entries, concat_ranges

ROOT = "r"
VECTOR_SCHEMA = "struct<terms: array<int>, weights: array<double>>"
FAN_OUT = 32

_SAMPLES_PER_CENTROID = 48
_KMEANS_ITERATIONS = 4
_WEIGHTS_AT_ONCE = 2**17
# Dense matrix multiplication is faster up to this many matrix rows per query term.
_LINES_PER_TERM = 12
# Products of quantized weights sum exactly in float32 up to 4, and similarities never exceed 1.
_QUANTIZATION_STEPS = 2**11
_COUNTERS_PER_NUMBER = 8
# These top levels have at most FAN_OUT + 1 nodes each, so their centroids are broadcast to avoid shuffling the rows.
_BROADCAST_LEVELS = 2
_ROWS_PER_PART = 8192
_ROWS_PER_TASK = 65_536
# A vector with more terms than this counts as several rows, so that row limits also bound memory.
_TERMS_PER_ROW = 256


class DotProducts:
    """Computes dot products between a subset of ``queries`` and a contiguous range of ``candidates``.

    With ``rough``, results are faster to compute but slightly overestimated. Weights are rounded up to few enough bits
    that float32 sums are exact, so the results are true upper bounds and do not depend on how vectors are batched.
    """

    def __init__(
        self, queries: pa.StructArray, candidates: pa.StructArray, rough: bool = False
    ):
        self._asked, self._known = (
            _quantize_entries(entries(side)) if rough else entries(side)
            for side in (queries, candidates)
        )
        self._starts = self._asked.rows.searchsorted(np.arange(len(queries) + 1))
        self._sizes = np.diff(self._starts)
        self._rough = rough
        max_size = self._sizes.max(initial=1)
        self._terms, self._weights = (
            sliding_window_view(np.pad(x, (0, max_size)), max_size)
            for x in self._asked[2:]
        )
        self._width = (
            max(self._asked.terms.max(initial=0), self._known.terms.max(initial=0)) + 1
        )

    def of(self, query_idx: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Score queries against candidates ``start:stop``, using one matrix row per term. Absent terms map to row 0."""
        span = slice(*self._known.rows.searchsorted([start, stop]))
        terms = np.flatnonzero(np.bincount(self._known.terms[span]) > 0)
        term_to_row = np.zeros(self._width, np.intp)
        right = np.zeros((len(terms) + 1, stop - start), self._weights.dtype)
        term_to_row[terms] = np.arange(1, len(right))
        flat_idx = term_to_row.take(self._known.terms[span]) * (stop - start) + (
            self._known.rows[span] - start
        )
        right.ravel()[flat_idx] = self._known.weights[span]

        is_dense = (
            len(right) * len(query_idx)
            <= _LINES_PER_TERM * self._sizes[query_idx].sum()
        )
        scores = (self._by_matrix if is_dense else self._by_lines)(
            query_idx, term_to_row, right
        )
        return scores if self._rough else scores.round(DECIMALS)

    def _by_matrix(
        self, query_idx: np.ndarray, line: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Score by dense matrix multiplication, which suits similar candidates with few distinct terms."""
        scores = np.empty((len(query_idx), right.shape[1]), right.dtype)
        batch_size = _WEIGHTS_AT_ONCE // len(right) + 1
        for offset in range(0, len(query_idx), batch_size):
            batch = query_idx[offset : offset + batch_size]
            left = np.zeros((len(batch), len(right)), right.dtype)
            entry_idx = concat_ranges(self._starts[batch], self._sizes[batch])
            row_offsets = np.repeat(
                np.arange(0, left.size, len(right)), self._sizes[batch]
            )
            left.ravel()[row_offsets + line.take(self._asked.terms.take(entry_idx))] = (
                self._asked.weights.take(entry_idx)
            )
            np.matmul(left, right, out=scores[offset : offset + batch_size])
        return scores

    def _by_lines(
        self, query_idx: np.ndarray, line: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Score by gathering only the matrix rows for each query's terms, which suits a matrix with many rows."""
        scores = np.empty((len(query_idx), right.shape[1]), right.dtype)
        longest_first = np.argsort(-self._sizes[query_idx])
        starts = self._starts[query_idx[longest_first]]
        sizes = self._sizes[query_idx[longest_first]]
        offset = 0
        while offset < len(query_idx):
            size = int(sizes[offset])
            batch = slice(
                offset,
                offset := offset + _WEIGHTS_AT_ONCE // (size * right.shape[1] + 1) + 1,
            )
            weights = self._weights[starts[batch], :size] * (
                np.arange(size) < sizes[batch, None]
            )
            candidate_weights = right.take(
                line.take(self._terms[starts[batch], :size]), axis=0
            )
            scores[longest_first[batch]] = (weights[:, None] @ candidate_weights)[:, 0]
        return scores


def _quantize_entries(vectors: SparseEntries) -> SparseEntries:
    return vectors._replace(
        weights=np.ceil(vectors.weights * _QUANTIZATION_STEPS).astype(np.float32)
        / _QUANTIZATION_STEPS
    )


def quantize_vectors(vectors: pa.StructArray) -> pa.StructArray:
    """Quantize weights so that each takes only a few bits on disk. ``rough`` dot products are unchanged."""
    quantized = _quantize_entries(entries(vectors))
    weights = pa.ListArray.from_arrays(
        quantized.rows.searchsorted(np.arange(quantized.size + 1)),
        quantized.weights.astype(float),
    )
    return pa.StructArray.from_arrays(
        [vectors.field("terms"), weights], ["terms", "weights"]
    )


def compute_dot_products(
    queries: pa.StructArray, candidates: pa.StructArray, rough: bool = False
) -> np.ndarray:
    """Return the dot products of ``queries`` with a small set of ``candidates``, one row per query."""
    return DotProducts(queries, candidates, rough).of(
        np.arange(len(queries)), 0, len(candidates)
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices. Small values use ``bincount`` to avoid a sort."""
    if values.max(initial=0) > _COUNTERS_PER_NUMBER * len(values):
        return np.unique(values, return_inverse=True)
    lookup = np.bincount(values)
    distinct = np.flatnonzero(lookup > 0)
    lookup[distinct] = np.arange(len(distinct))
    return distinct, lookup.take(values)


def pool_vectors(
    vectors: pa.StructArray, groups: np.ndarray, agg_func: np.ufunc, unit: bool = False
) -> pa.StructArray:
    """Aggregate weights by group and term, returning one vector per non-empty group."""
    sparse = entries(vectors)
    width = int(sparse.terms.max(initial=0)) + 1
    keys, key_idx = _unique_with_inverse(groups[sparse.rows] * width + sparse.terms)
    _, starts, group_idx = np.unique(
        keys // width, return_index=True, return_inverse=True
    )
    weights, offsets = np.zeros(len(keys)), np.append(starts, len(keys))
    agg_func.at(weights, key_idx, sparse.weights)
    if unit:
        weights /= np.sqrt(np.bincount(group_idx, weights**2))[group_idx]
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in ((keys % width).astype(np.int32), weights)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "weights"])


def _fit_centroids(shuffled: pa.StructArray, count: int) -> pa.StructArray:
    sample = shuffled[: count * _SAMPLES_PER_CENTROID]
    centres = shuffled[:count]
    for _ in range(_KMEANS_ITERATIONS):
        centres = pool_vectors(
            sample,
            compute_dot_products(sample, centres).argmax(axis=1),
            np.add,
            unit=True,
        )
    return centres


def _assign_child_clusters(
    vectors: pa.StructArray, centres: pa.StructArray
) -> np.ndarray:
    """Assign vectors to their nearest centroid. If one gets over 75%, its farthest vectors form an extra cluster."""
    scores = compute_dot_products(vectors, centres)
    labels = scores.argmax(axis=1)
    largest_cluster = np.flatnonzero(labels == np.bincount(labels).argmax())
    nearest_first = largest_cluster[
        np.argsort(-scores[largest_cluster].max(axis=1), kind="stable")
    ]
    labels[nearest_first[max(len(labels) * 3 // 4, 1) :]] = len(centres)
    return labels


def split_into_clusters(shuffled: pa.StructArray, max_rows: int) -> list[np.ndarray]:
    """Split a task's vectors once if there are more than ``max_rows``, and return the indices in each cluster."""
    if len(shuffled) <= max_rows:
        return [np.arange(len(shuffled))]
    labels = _assign_child_clusters(
        shuffled,
        _fit_centroids(shuffled, min(math.ceil(2 * len(shuffled) / max_rows), FAN_OUT)),
    )
    return [np.flatnonzero(labels == label) for label in np.unique(labels)]


def small_clusters(shuffled: pa.StructArray, max_rows: int) -> list[np.ndarray]:
    """Split the vectors recursively until no cluster exceeds ``max_rows``."""
    if len(clusters := split_into_clusters(shuffled, max_rows)) == 1:
        return clusters
    return [
        cluster[leaf]
        for cluster in clusters
        for leaf in small_clusters(shuffled.take(cluster), max_rows)
    ]


def task_count_for(rows: DataFrame) -> int:
    """Return a task count that bounds the number of rows per task. ``rows`` should be materialized."""
    return max(
        get_task_count(rows.sparkSession), math.ceil(rows.count() / _ROWS_PER_TASK)
    )


def _assign_to_children(
    part: pa.Table, centres: pa.StructArray, idf: Sequence[float]
) -> pa.Table:
    """Assign a batch of one node's rows to its children. Sort by child, since similar rows compress better together."""
    part, node = part.sort_by("draw"), part["node"][0].as_py()
    labels = _assign_child_clusters(
        restore_arrow_vectors(part["vector"].combine_chunks(), idf), centres
    )
    assigned = part.drop_columns("node").append_column(
        "node", [[f"{node}.{label}" for label in labels]]
    )
    return assigned.take(np.argsort(labels, kind="stable"))


def _assign_with_broadcast_centres(
    members: DataFrame, centres_df: DataFrame, idf: Sequence[float]
) -> DataFrame:
    """Broadcast the centroids of a few nodes and assign their rows to child nodes, one batch at a time."""
    schema = members.schema.toNullable()
    centres_bc = members.sparkSession.sparkContext.broadcast(centres_df.toArrow())

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres_by_node = dict(
            zip(centres_bc.value["node"].to_pylist(), centres_bc.value["centres"])
        )
        for batch in batches:
            for node in batch["node"].unique().to_pylist():
                node_rows = pa.Table.from_batches(
                    [batch.filter(pc.equal(batch["node"], node))]
                )
                assigned = _assign_to_children(
                    node_rows, centres_by_node[node].values, idf
                )
                yield from assigned.select(schema.names).cast(
                    to_arrow_schema(schema)
                ).to_batches()

    return members.mapInArrow(assign_batches, schema)


def _split_nodes(
    rows: DataFrame, large_nodes: DataFrame, idf: Sequence[float], depth: int
) -> DataFrame:
    """Split the ``large_nodes`` at ``depth`` and assign their rows to the new child nodes."""
    schema = rows.schema.toNullable()

    def fit_node(sample: pa.Table) -> pa.Table:
        shuffled = restore_arrow_vectors(
            sample.sort_by("draw")["vector"].combine_chunks(), idf
        )
        centres = _fit_centroids(shuffled, sample["children"][0].as_py())
        return pa.table(
            {
                "node": sample["node"][:1],
                "centres": pa.ListArray.from_arrays([0, len(centres)], centres),
            }
        )

    def assign_partition(part: pa.Table, node_centres: pa.Table) -> pa.Table:
        if not len(part):
            return pa.table({})
        return (
            _assign_to_children(part, node_centres["centres"][0].values, idf)
            .select(schema.names)
            .cast(to_arrow_schema(schema))
        )

    members = skew_join(rows, large_nodes, "node", "inner").withColumn(
        "part", expr("pmod(draw, parts)")
    )
    sample_rank = (
        row_number().over(Window.partitionBy("node").orderBy("draw")).alias("drawn")
    )
    # Spark does not push a limit this large below the shuffle, so pre-filter to the lowest draw values.
    ranked = members.where("draw <= last_draw").select(
        "node", "children", "draw", "vector", sample_rank
    )
    sample = ranked.where(col("drawn") <= FAN_OUT * _SAMPLES_PER_CENTROID)
    centres_df = sample.groupBy("node").applyInArrow(
        fit_node, f"node string, centres array<{VECTOR_SCHEMA}>"
    )
    if depth < _BROADCAST_LEVELS:
        return _assign_with_broadcast_centres(
            members.select(schema.names), centres_df, idf
        )
    cogroup_inputs = (
        members.drop("children", "parts", "last_draw"),
        centres_df.join(large_nodes, "node").selectExpr(
            "node", "explode(sequence(0L, parts - 1)) AS part", "centres"
        ),
    )
    num_tasks = task_count_for(rows)
    parts, centres = (
        df.repartition(num_tasks, "node", "part") for df in cogroup_inputs
    )
    return (
        parts.groupBy("node", "part")
        .cogroup(centres.groupBy("node", "part"))
        .applyInArrow(assign_partition, schema)
    )


def assign_leaf_nodes(
    training: DataFrame, max_rows: int, scratch: ScratchFolder, idf: Sequence[float]
) -> tuple[DataFrame, int]:
    """Return the rows with their leaf ``node`` and a random sort key ``draw``, along with the tree depth.

    Each leaf has at most ``max_rows`` rows. Input and output vectors are in compact form, with ``idf`` divided out.
    """
    rows = training.withColumns({"draw": xxhash64("row_id"), "node": lit(ROOT)})
    leaves = []
    while True:
        node_sizes = rows.groupBy("node").agg(
            expr(f"sum(ceil(size(vector.terms) / {_TERMS_PER_ROW})) AS size"),
            expr(
                f"min(draw) + pow(2, 64) * {2 * FAN_OUT * _SAMPLES_PER_CENTROID} / count(*) AS last_draw"
            ),
        )
        children_sql = f"least(ceil(2 * size / {max_rows}), {FAN_OUT}) AS children"
        parts_sql = f"ceil(size / {_ROWS_PER_PART}) AS parts"
        large_nodes = scratch.stage(
            node_sizes.where(f"size > {max_rows}").selectExpr(
                "node", children_sql, parts_sql, "last_draw"
            )
        )
        if large_nodes.isEmpty():
            return reduce(DataFrame.unionByName, leaves, rows), len(leaves)
        leaves.append(skew_join(rows, large_nodes, "node", "left_anti"))
        rows = scratch.stage(_split_nodes(rows, large_nodes, idf, len(leaves) - 1))
