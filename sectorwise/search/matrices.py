"""Sparse vectors as small matrices, for use inside a task.

Spark routes queries to training rows. Scoring them as matrices avoids materializing name pairs as rows: a task
outputs only a few results per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sectorwise.functions.votes import DECIMALS

QUERIES_PER_BLOCK = 128

# Up to this many possible pairs per product, accumulating the products in place is cheaper than sorting them.
_PAIRS_PER_PRODUCT = 32


class SparseEntries(NamedTuple):
    """The non-zero entries of ``size`` vectors in coordinate (COO) format, sorted by row."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def entries(vectors: pa.StructArray) -> SparseEntries:
    terms = pc.struct_field(vectors, "terms")
    weights = pc.struct_field(vectors, "weights")
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(terms).to_numpy())
    return SparseEntries(
        len(vectors),
        rows,
        pc.list_flatten(terms).to_numpy(),
        pc.list_flatten(weights).to_numpy(),
    )


def iter_query_blocks(queries: pa.StructArray, width: int) -> Iterator[SparseEntries]:
    """Yield the queries in blocks, dropping term ids of ``width`` or more, which cannot match."""
    for start in range(0, len(queries), QUERIES_PER_BLOCK):
        block = entries(queries[start : start + QUERIES_PER_BLOCK])
        yield SparseEntries(
            block.size, *(column[block.terms < width] for column in block[1:])
        )


def to_dense(vectors: SparseEntries, width: int) -> np.ndarray:
    matrix = np.zeros((vectors.size, width))
    matrix[vectors.rows, vectors.terms] = vectors.weights
    return matrix


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def iter_similarities(
    queries: pa.StructArray, page: pa.StructArray
) -> Iterator[np.ndarray]:
    """Yield the rounded cosine similarities of each block of queries to a small page of vectors."""
    page_entries = entries(page)
    terms, page_term_idx = np.unique(page_entries.terms, return_inverse=True)
    for block in iter_query_blocks(queries, terms.max(initial=-1) + 1):
        # Only shared terms get their own column; all others map to column 0, which is excluded from the product.
        query_term_idx = terms.searchsorted(block.terms)
        is_on_page = terms[query_term_idx] == block.terms
        is_shared = np.bincount(query_term_idx[is_on_page], minlength=len(terms)) > 0
        column_idx = np.cumsum(is_shared) * is_shared
        width = is_shared.sum() + 1
        query_matrix = to_dense(
            block._replace(terms=column_idx[query_term_idx] * is_on_page), width
        )
        yield (
            query_matrix[:, 1:]
            @ to_dense(page_entries._replace(terms=column_idx[page_term_idx]), width)[
                :, 1:
            ].T
        ).round(DECIMALS)


def iter_overlapping_pairs(
    queries: pa.StructArray, page: pa.StructArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sorted (query, page row) pairs that share a term, with their similarities, one block at a time.

    Pairs are generated from the page's posting lists, so no other pairs are scored.
    """
    page_entries = entries(page)
    by_term = np.argsort(page_entries.terms, kind="stable")
    terms = page_entries.terms[by_term]
    rows = page_entries.rows[by_term]
    weights = page_entries.weights[by_term]
    for block_idx, block in enumerate(
        iter_query_blocks(queries, terms.max(initial=-1) + 1)
    ):
        starts = terms.searchsorted(block.terms)
        sizes = terms.searchsorted(block.terms, "right") - starts
        if sizes.sum() * _PAIRS_PER_PRODUCT < block.size * page_entries.size:
            posting_idx = concat_ranges(starts, sizes)
            pairs, pair_idx = np.unique(
                np.repeat(block.rows, sizes) * page_entries.size + rows[posting_idx],
                return_inverse=True,
            )
            scores = np.bincount(
                pair_idx, np.repeat(block.weights, sizes) * weights[posting_idx]
            ).astype(float)
            query_idx, row_idx = np.divmod(pairs, page_entries.size)
        else:
            posting_slices = [
                slice(start, start + size)
                for start, size in zip(starts.tolist(), sizes.tolist())
            ]
            query_idx, row_idx, scores = _accumulate_products(
                block,
                posting_slices,
                SparseEntries(page_entries.size, rows, terms, weights),
            )
        yield block_idx * QUERIES_PER_BLOCK + query_idx, row_idx, scores.round(DECIMALS)


def _accumulate_products(
    block: SparseEntries, posting_slices: list[slice], postings: SparseEntries
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted pairs and their dot products, given the slice of ``postings`` matching each block entry."""
    totals = np.zeros(postings.size)
    rows = []
    scores = []
    for start, stop in pairwise(
        block.rows.searchsorted(np.arange(block.size + 1)).tolist()
    ):
        for posting_slice, weight in zip(
            posting_slices[start:stop], block.weights[start:stop]
        ):
            np.add.at(
                totals,
                postings.rows[posting_slice],
                weight * postings.weights[posting_slice],
            )
        rows.append(np.flatnonzero(totals != 0))
        scores.append(totals.take(rows[-1]))
        totals.fill(0)
    return (
        np.repeat(np.arange(block.size), list(map(len, rows))),
        np.concatenate(rows),
        np.concatenate(scores),
    )
