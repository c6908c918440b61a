"""Build and search one routed index shard in a task. Its blocks and their cells each store maximum term weights."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sectorwise.search.clusters import (
    DotProducts,
    split_into_clusters,
    pool_vectors,
    compute_dot_products,
    quantize_vectors,
    small_clusters,
)
from sectorwise.search.compact import restore_arrow_vectors
from sectorwise.search.finder import Quota
from sectorwise.search.inverted import BOUND_TOLERANCE

BLOCK_ROWS = 768
CELL_ROWS = 128

_COLUMNS = ["ceiling", "cells", "sizes", "members"]
# Search this many of a query's highest-bound blocks and cells first, to raise the pruning cutoff for the rest.
_FIRST_BLOCKS, _FIRST_CELLS = 2, 4


def split_into_blocks(shuffled: pa.StructArray, idf: Sequence[float] = ()) -> pa.Table:
    """Return one row per block: its ``ceiling``, the ceilings and ``sizes`` of its ``cells``, and their ``members``.

    Member vectors are passed and stored without ``idf`` weighting. Ceilings are weighted per-term maxima, rounded up.
    """
    vectors = restore_arrow_vectors(shuffled.field("vector"), idf)

    def build_block(row_idx: np.ndarray) -> pa.Table:
        cells = small_clusters(vectors.take(row_idx), CELL_ROWS)
        by_cell = row_idx[np.concatenate(cells)]
        rows = shuffled.take(by_cell)
        sizes = list(map(len, cells))
        max_weights = quantize_vectors(
            pool_vectors(
                vectors.take(by_cell),
                np.repeat(np.arange(len(cells)), sizes),
                np.maximum,
            )
        )
        columns = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (max_weights, sizes, rows)
        ]
        return pa.table(
            [
                pool_vectors(max_weights, np.zeros(len(cells), np.int64), np.maximum),
                *columns,
            ],
            _COLUMNS,
        )

    return pa.concat_tables(map(build_block, split_into_clusters(vectors, BLOCK_ROWS)))


def can_reach_similarity(
    bounds: np.ndarray, similarity: np.ndarray | float
) -> np.ndarray:
    """Return a mask of each query's upper bounds that are positive and reach ``similarity``, within tolerance."""
    return bounds > np.maximum(similarity - BOUND_TOLERANCE, 0).reshape(-1, 1)


def upper_bounds(
    query_vectors: pa.StructArray, max_weights: pa.StructArray
) -> np.ndarray:
    """Bound similarity by the lesser of a query's dot product with ``max_weights`` and its norm over shared terms."""

    def pow_weights(vectors: pa.StructArray, exponent: int) -> pa.StructArray:
        weights = vectors.field("weights")
        offsets = pc.subtract(weights.offsets, weights.offsets[0])
        powers = pa.ListArray.from_arrays(
            offsets, weights.flatten().to_numpy() ** exponent
        )
        return pa.StructArray.from_arrays(
            [vectors.field("terms"), powers], ["terms", "weights"]
        )

    norms = np.sqrt(
        compute_dot_products(pow_weights(query_vectors, 2), pow_weights(max_weights, 0))
        + BOUND_TOLERANCE
    )
    return np.minimum(
        compute_dot_products(query_vectors, max_weights, rough=True), norms
    )


def _split_search_passes(
    bounds: np.ndarray, top_n: int
) -> tuple[np.ndarray, np.ndarray]:
    in_first_pass = bounds >= np.sort(bounds)[:, -top_n:][:, :1]
    return in_first_pass, ~in_first_pass


def _iter_queries_by_part(scan_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (part, np.flatnonzero(scan_mask[:, part]))
        for part in np.flatnonzero(scan_mask.any(axis=0))
    )


def search_shard(
    queries: pa.RecordBatch,
    blocks: pa.Table,
    quota: Quota,
    threshold: float,
    prev_threshold: float,
    idf: Sequence[float] = (),
) -> tuple[pa.RecordBatch, int]:
    """Return each query's top matches in a shard scoring at least ``reached``, and the number of pairs evaluated.

    Only cells whose upper bound lies between ``threshold`` and ``prev_threshold`` are scanned.
    """
    query_vectors = queries["vector"]
    cutoffs = queries["reached"].to_numpy()
    max_weights, cells, sizes, members = (
        column.combine_chunks() for column in blocks.select(_COLUMNS).columns
    )
    rows = pa.RecordBatch.from_struct_array(members.flatten())
    row_offsets = np.append(0, np.cumsum(sizes.flatten()))
    block_bounds = upper_bounds(query_vectors, max_weights)
    cell_offsets = cells.offsets.to_numpy()
    cell_products = DotProducts(query_vectors, cells.flatten(), rough=True)
    row_products = DotProducts(
        query_vectors, restore_arrow_vectors(rows["vector"], idf)
    )

    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    num_pairs = block_bounds.size
    for block_mask in _split_search_passes(block_bounds, _FIRST_BLOCKS):
        cell_bounds = np.zeros((len(queries), cell_offsets[-1]))
        for block, active in _iter_queries_by_part(
            block_mask
            & can_reach_similarity(block_bounds, np.maximum(cutoffs, threshold))
        ):
            start, stop = cell_offsets[block : block + 2].tolist()
            # Cap at the block's bound so a cell isn't treated as scanned by an earlier pass that pruned its block.
            cell_bounds[active, start:stop] = np.minimum(
                cell_products.of(active, start, stop), block_bounds[active, block, None]
            )
            num_pairs += len(active) * (stop - start)
        cell_bounds *= can_reach_similarity(
            cell_bounds, threshold
        ) & ~can_reach_similarity(cell_bounds, prev_threshold)
        for cell_mask in _split_search_passes(cell_bounds, _FIRST_CELLS):
            for cell, active in _iter_queries_by_part(
                cell_mask & can_reach_similarity(cell_bounds, cutoffs)
            ):
                scores = row_products.of(
                    active, row_offsets[cell], row_offsets[cell + 1]
                )
                query_idx, row_idx = np.nonzero(
                    (scores > 0) & (scores >= cutoffs[active, None])
                )
                candidates.append(
                    (
                        active[query_idx],
                        row_offsets[cell] + row_idx,
                        scores[query_idx, row_idx],
                    )
                )
                num_pairs += scores.size
            query_idx, row_idx, scores = map(np.concatenate, zip(*candidates))
            selected = quota.choose(query_idx, scores, rows, row_idx)
            candidates = [(query_idx[selected], row_idx[selected], scores[selected])]
            cutoffs = np.maximum(
                cutoffs,
                quota.reached(query_idx[selected], scores[selected], len(queries)),
            )
    [(query_idx, row_idx, scores)] = candidates
    matches = (
        rows.drop_columns("vector")
        .take(row_idx)
        .add_column(0, "similarity", pa.array(scores))
    )
    return matches.add_column(0, "_query", queries["_query"].take(query_idx)), num_pairs
