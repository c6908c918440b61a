"""Word shingling, MinHash signatures, and connected components for small task-local graphs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sectorwise.llm.chunks import (
    Words,
    iter_chunks,
    find_run_offsets,
    mix,
    sizes_to_offsets,
)

SHINGLE_WORDS = 5
SKETCH_TOKENS = 128

_MULTIPLIERS = mix(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)) | 1
_EMPTY_TEXT_SHINGLES = np.ones(1, np.uint64)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes, after lowercasing and splitting on ASCII whitespace.

    A text with fewer than ``shingle_size`` words produces a single shingle, even if it is null or has no words.
    """
    hash_sets = []
    for _, chunk in iter_chunks(texts):
        lowercased = chunk.lower()
        ngrams, _, offsets = Words.of(lowercased, ~lowercased.is_space()).grams(
            shingle_size
        )
        for hashes in map(np.sort, np.split(mix(ngrams), offsets[1:-1])):
            hash_sets.append(
                hashes[find_run_offsets(hashes)[:-1]]
                if len(hashes)
                else _EMPTY_TEXT_SHINGLES
            )
    return hash_sets


def compute_minhashes(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of 16-bit MinHash values per set. The match rate of two rows estimates Jaccard similarity."""
    hashes = np.concatenate(hash_sets)
    starts = sizes_to_offsets([len(hash_set) for hash_set in hash_sets])[:-1]
    minhashes = [
        np.minimum.reduceat(hashes * multiplier, starts) for multiplier in _MULTIPLIERS
    ]
    return mix(np.stack(minhashes, axis=1)).astype(np.uint16)


def label_connected_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component. Edges ``src``/``dst`` are indices into ``nodes``."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    src = inverse[src]
    dst = inverse[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return unique_nodes[roots[inverse]]
