"""Exact neighbour search over a bounded set of training vectors in one task. An upper bound prunes nearly all pairs.

Terms are grouped, and each vector is summarized by its L2 norm per group (``outlines``). By the Cauchy-Schwarz
inequality, the dot product of two vectors' group norms is an upper bound on their similarity, so a row is pruned if
that cheap bound is below a similarity that ``k`` other rows are known to reach.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sectorwise.functions.votes import DECIMALS
from sectorwise.search.matrices import (
    QUERIES_PER_BLOCK,
    SparseEntries,
    iter_query_blocks,
    to_dense,
    entries,
    concat_ranges,
)

# Covers the rounding error of a bound that is computed in single precision.
_BOUND_TOLERANCE = 1e-4
_WEIGHTS_AT_ONCE = 2**17


def _positions_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    positions = np.arange(len(keys[0]))
    return positions - np.maximum.accumulate(
        positions * np.any([key != np.roll(key, 1) for key in keys], axis=0)
    )


class Quota(NamedTuple):
    """Limits each query to ``k`` neighbours, with at most ``per_oid`` for any one ``oid`` if that is set."""

    k: int
    per_oid: int | None = None

    def choose(
        self,
        query_idx: np.ndarray,
        scores: np.ndarray,
        rows: pa.Table,
        row_idx: np.ndarray,
    ) -> np.ndarray:
        """Return indices of the pairs within the quota, sorted by query, then by descending score and ``row_id``."""
        order = np.lexsort((~rows["row_id"].to_numpy()[row_idx], -scores, query_idx))
        if self.per_oid:
            oids = rows["oid"].to_numpy()[row_idx[order]]
            by_oid = np.lexsort((oids, query_idx[order]))
            order = order[
                np.sort(
                    by_oid[
                        _positions_in_runs(query_idx[order][by_oid], oids[by_oid])
                        < self.per_oid
                    ]
                )
            ]
        return order[_positions_in_runs(query_idx[order]) < self.k]

    def reached(
        self, query_idx: np.ndarray, scores: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Return each query's k-th best similarity among the selected pairs, or 0 if it has fewer than ``k``."""
        is_kth = _positions_in_runs(query_idx) == self.k - 1
        return np.bincount(query_idx[is_kth], scores[is_kth], num_queries)


def _deduplicate_vectors(vectors: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the distinct vectors in a batch and the inverse indices that reconstruct the batch."""
    sparse = entries(vectors)
    packed = np.column_stack([sparse.terms, sparse.weights])
    offsets = (
        np.searchsorted(sparse.rows, np.arange(sparse.size + 1)) * 2 * packed.itemsize
    )
    keys = pa.Array.from_buffers(
        pa.large_binary(),
        sparse.size,
        [None, pa.py_buffer(offsets), pa.py_buffer(packed)],
    )
    _, first_idx, inverse = np.unique(
        keys.dictionary_encode().indices, return_index=True, return_inverse=True
    )
    return vectors.take(first_idx), inverse


class NeighbourFinder:
    """An in-memory nearest-neighbour index over a set of training rows."""

    def __init__(self, training: pa.Table, quota: Quota):
        self.quota = quota
        self.carried = training.drop_columns("vector").combine_chunks()
        self.stripes = max(256, 3 * quota.k)
        self.size = (len(training) // self.stripes + 1) * self.stripes
        self.known = entries(training["vector"])
        self.starts = np.searchsorted(self.known.rows, np.arange(self.size + 1))
        # These rows are always candidates, because they pad the results of a query with too few matches.
        zeros = np.zeros(len(training))
        self.fill = quota.choose(zeros, zeros, self.carried, np.arange(len(training)))

        # Long vectors are expensive to score, so they get more term groups and a smaller initial sample.
        terms_per_row = len(self.known.terms) // self.size + 1
        self.groups = min(48 + terms_per_row * 4 // 3, 256)
        self.samples = min(max(3 * quota.k, 400 // terms_per_row), self.stripes)

        # Groups are term id ranges of equal total squared weight; co-occurring terms have adjacent ids.
        cumulative_mass = np.cumsum(
            np.bincount(self.known.terms, self.known.weights**2, minlength=1)
        )
        self.group_of = (
            cumulative_mass * self.groups / (cumulative_mass[-1] + 1)
        ).astype(np.int32)
        padding = np.zeros((self.size - len(training), self.groups), np.float32)
        self.outlines = np.vstack(
            [
                *map(
                    self._outlines,
                    iter_query_blocks(training["vector"], len(cumulative_mass)),
                ),
                padding,
            ]
        )

    def nearest(self, queries: pa.StructArray) -> pa.ListArray:
        """Return each query's nearest neighbours among the indexed rows."""
        distinct, inverse = _deduplicate_vectors(queries.drop_null())
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for block_idx, block in enumerate(
            iter_query_blocks(distinct, len(self.group_of))
        ):
            query_matrix = to_dense(block, len(self.group_of))
            query_idx, row_idx, scores = self._best(
                query_matrix,
                *np.divmod(self._candidates(block, query_matrix), self.size),
            )
            results.append((block_idx * QUERIES_PER_BLOCK + query_idx, row_idx, scores))
        query_idx, row_idx, scores = map(np.concatenate, zip(*results))

        matches = self.carried.take(row_idx).add_column(0, "similarity", [scores])
        neighbours = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in matches.columns],
            matches.column_names,
        )
        # Null vectors map to an extra empty list at the end.
        neighbour_lists = pa.ListArray.from_arrays(
            query_idx.searchsorted(np.arange(len(distinct) + 2)), neighbours
        )
        list_idx = np.full(len(queries), len(distinct))
        list_idx[queries.is_valid().to_numpy(zero_copy_only=False)] = inverse
        return neighbour_lists.take(list_idx)

    def _best(
        self, query_matrix: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = self._score(query_matrix, query_idx, row_idx)
        selected = self.quota.choose(query_idx, scores, self.carried, row_idx)
        return query_idx[selected], row_idx[selected], scores[selected]

    def _outlines(self, vectors: SparseEntries) -> np.ndarray:
        flat_idx = vectors.rows * self.groups + self.group_of[vectors.terms]
        squared_norms = np.bincount(
            flat_idx, vectors.weights**2, vectors.size * self.groups
        )
        return np.sqrt(squared_norms.astype(np.float32)).reshape(
            vectors.size, self.groups
        )

    def _candidates(self, block: SparseEntries, query_matrix: np.ndarray) -> np.ndarray:
        bounds = self._outlines(block) @ self.outlines.T

        # Derive a pruning threshold by scoring a few rows, each with the highest upper bound in its stripe.
        striped = bounds.reshape(block.size, self.stripes, -1)
        best_per_stripe = (
            striped.argmax(axis=2) + np.arange(self.stripes) * striped.shape[2]
        )
        top_stripes = np.take_along_axis(bounds, best_per_stripe, 1).argpartition(
            -self.samples
        )[:, -self.samples :]
        sample = np.take_along_axis(best_per_stripe, top_stripes, 1)
        is_valid = sample < len(self.carried)
        query_idx, _, scores = self._best(
            query_matrix, np.nonzero(is_valid)[0], sample[is_valid]
        )
        thresholds = self.quota.reached(query_idx, scores, block.size).astype(
            np.float32
        )

        bounds[:, self.fill] = np.inf
        return np.flatnonzero(
            bounds > np.maximum(thresholds - _BOUND_TOLERANCE, 0)[:, None]
        )

    def _score(
        self, query_matrix: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Return the rounded cosine similarities of the given pairs."""
        lengths = self.starts[row_idx + 1] - self.starts[row_idx]
        scores = np.zeros(len(row_idx))
        for batch in np.array_split(
            np.flatnonzero(lengths), lengths.sum() // _WEIGHTS_AT_ONCE + 1
        ):
            sizes = lengths[batch]
            entry_idx = concat_ranges(self.starts[row_idx[batch]], sizes)
            flat_idx = np.repeat(
                query_idx[batch] * query_matrix.shape[1], sizes
            ) + self.known.terms.take(entry_idx)
            scores[batch] = np.add.reduceat(
                query_matrix.take(flat_idx) * self.known.weights.take(entry_idx),
                np.cumsum(sizes) - sizes,
            )
        return scores.round(DECIMALS)
