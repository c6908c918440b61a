"""Tests for the vector arithmetic within a single character search task, using synthetic vectors."""

from __future__ import annotations

import numpy as np
import pytest

from sectorwise.search import clusters, matrices
from tests.test_search import name_like_vectors


def dense(vectors, width: int) -> np.ndarray:
    return matrices.to_dense(matrices.entries(vectors), width)


@pytest.mark.parametrize("vocabulary", [100, 5000])
def test_approximate_dot_products_are_tight_upper_bounds_for_each_summation_strategy(
    monkeypatch, vocabulary
):
    monkeypatch.setattr(clusters, "_WEIGHTS_AT_ONCE", 5000)
    queries = name_like_vectors(1, 200, 30, vocabulary)
    training = name_like_vectors(2, 90, 30, vocabulary)
    exact = dense(queries, vocabulary) @ dense(training, vocabulary).T
    approx = clusters.compute_dot_products(queries, training, rough=True)
    assert (
        approx.dtype == np.float32
        and np.all(exact <= approx)
        and np.all(approx < exact + 0.01)
    )
    for lines_per_term in (0, vocabulary):
        monkeypatch.setattr(clusters, "_LINES_PER_TERM", lines_per_term)
        assert np.allclose(
            clusters.compute_dot_products(queries, training), exact, rtol=0, atol=1e-9
        )
        assert np.array_equal(
            clusters.DotProducts(queries, training, True).of(
                np.arange(3, 200, 7), 5, 60
            ),
            approx[3::7, 5:60],
        )


@pytest.mark.parametrize(("vocabulary", "is_sorted"), [(100, False), (40_000, True)])
def test_pooling_sorts_weights_only_for_large_vocabulary(
    monkeypatch, vocabulary, is_sorted
):
    vectors = name_like_vectors(1, 90, 30, vocabulary)
    unique = np.unique
    sorted_sizes = []
    monkeypatch.setattr(
        np,
        "unique",
        lambda arr, **kwargs: sorted_sizes.append(len(arr)) or unique(arr, **kwargs),
    )
    max_pooled = clusters.pool_vectors(vectors, np.repeat([0, 1, 3], 30), np.maximum)
    assert np.array_equal(
        dense(max_pooled, vocabulary),
        dense(vectors, vocabulary).reshape(3, 30, -1).max(axis=1),
    )
    assert (len(matrices.entries(vectors).terms) in sorted_sizes) == is_sorted
