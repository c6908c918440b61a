"""Compare every search strategy with brute-force scoring of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sectorwise import search
from sectorwise.operators import skew
from sectorwise.search import (
    approximate,
    clusters,
    inverted,
    matrices,
    pages,
    postings,
    reach,
    routed,
    shard,
)
from sectorwise.search.broadcast import BroadcastIndex
from sectorwise.search.inverted import InvertedIndex
from sectorwise.search.postings import PostingsIndex
from sectorwise.search.routed import RoutedIndex
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    assert_same_rows,
    settings,
)

TERMS = 60
SCHEMA = "row_id bigint, oc_id bigint, vector struct<terms: array<int>, weights: array<double>>"


def random_vectors(seed: int, count: int) -> np.ndarray:
    """Generate unit vectors with skewed term frequencies and many ties. Some are empty; about a third are identical."""
    rng = random.Random(seed)
    vectors = np.zeros((count, TERMS))
    for vector in vectors:
        terms = rng.choices(
            range(TERMS), [1.12**term for term in range(TERMS)], k=rng.randrange(7)
        )
        for term in [40, 58] if rng.random() < 1 / 3 else terms:
            vector[term] = 1 + (TERMS - term) // 12
        vector /= np.linalg.norm(vector) or 1
    return vectors


def make_vectors_df(spark, vectors: np.ndarray):
    rows = [
        (
            row_id,
            max(row_id % 60, 20),
            (np.flatnonzero(vector).tolist(), vector[vector > 0].tolist()),
        )
        for row_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def name_like_vectors(
    seed: int, count: int, num_terms: int, vocab_size: int
) -> pa.StructArray:
    """Generate vectors for variants of 3,000 synthetic names, each with about 20% of its terms randomly replaced."""
    names = np.random.default_rng(0).integers(vocab_size, size=(3000, num_terms))
    rng = np.random.default_rng(seed)
    rows = names[rng.integers(len(names), size=count)]
    rows = np.where(
        rng.random(rows.shape) < 0.2, rng.integers(vocab_size, size=rows.shape), rows
    )
    term_ids = [np.array(sorted(set(row)), np.int32) for row in rows.tolist()]
    weights = [(2 + row % 3) / np.linalg.norm(2 + row % 3) for row in term_ids]
    return pa.StructArray.from_arrays(
        [pa.array(term_ids), pa.array(weights)], ["terms", "weights"]
    )


def with_row_ids(vectors: pa.StructArray) -> pa.Table:
    return pa.table({"row_id": np.arange(len(vectors)), "vector": vectors})


@pytest.fixture
def tiny_pages(spark, monkeypatch):
    """Lower size limits so small inputs span many pages, replicas and salts, and disable automatic broadcast joins."""
    monkeypatch.setattr(inverted, "POSTINGS_PER_PAGE", 32)
    monkeypatch.setattr(reach, "VECTORS_PER_PAGE", 32)
    monkeypatch.setattr(postings, "POSTINGS_PER_PAGE", 32)
    monkeypatch.setattr(routed, "SHARD_ROWS", 300)
    monkeypatch.setattr(shard, "BLOCK_ROWS", 64)
    monkeypatch.setattr(shard, "CELL_ROWS", 16)
    monkeypatch.setattr(clusters, "_ROWS_PER_PART", 1000)
    monkeypatch.setattr(pages, "QUERIES_PER_COPY", 40)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def choose(monkeypatch, strategy) -> None:
    """Patch the thresholds so that exact search selects the given strategy."""
    if strategy in (RoutedIndex, PostingsIndex):
        monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(
            search, "MAX_TERMS_FOR_POSTINGS", TERMS if strategy is PostingsIndex else 0
        )


@pytest.mark.parametrize(
    ("strategy", "training_rows", "k"),
    [
        (BroadcastIndex, 9000, 5),
        (BroadcastIndex, 256, 1),
        (BroadcastIndex, 700, 100),
        (BroadcastIndex, 2, 3),
        (RoutedIndex, 9000, 5),
        (RoutedIndex, 2000, 100),
        (RoutedIndex, 2, 3),
        (PostingsIndex, 9000, 5),
        (PostingsIndex, 2000, 100),
        (PostingsIndex, 2, 3),
        (InvertedIndex, 900, 5),
        (InvertedIndex, 2, 3),
    ],
)
def test_exact_search_matches_brute_force(
    spark, monkeypatch, tiny_pages, strategy, training_rows, k
):
    choose(monkeypatch, strategy)
    training = random_vectors(1, training_rows)
    queries = np.vstack([random_vectors(2, 300), np.eye(TERMS)])
    training_df = make_vectors_df(spark, training)
    if strategy is InvertedIndex:
        index = search.build_open_vocabulary_index(training_df, k, 0.0)
    else:
        index = search.exact_index(training_df, k, search.Size.of(training_df))
    assert isinstance(index, strategy)

    query_df = make_vectors_df(spark, queries).union(
        spark.createDataFrame([(-1, None, None)], SCHEMA)
    )
    actual = {
        row.row_id: row.found
        for row in index.with_neighbours(query_df, "found").collect()
    }
    assert actual.pop(-1) == []
    for query_id, scores in enumerate((queries @ training.T).round(9)):
        top_k = sorted(zip(scores, range(training_rows)), reverse=True)[:k]
        assert [tuple(neighbour) for neighbour in actual[query_id]] == [
            (*pair, max(pair[1] % 60, 20)) for pair in top_k
        ]


@pytest.mark.parametrize("strategy", [BroadcastIndex, RoutedIndex, PostingsIndex])
def test_neighbour_lists_respect_per_oid_limit(
    spark, monkeypatch, tiny_pages, strategy
):
    choose(monkeypatch, strategy)
    training = random_vectors(9, 3000)
    queries = random_vectors(10, 100)
    training_df = make_vectors_df(spark, training).selectExpr(
        "row_id", "if(row_id > 1000, 0, oc_id) AS oid", "vector"
    )
    index = search.exact_index(training_df, 4, search.Size.of(training_df), per_oid=2)
    for query in index.with_neighbours(
        make_vectors_df(spark, queries), "found"
    ).collect():
        oid_counts, expected = Counter(), []
        for _, row_id in sorted(
            zip((training @ queries[query.row_id]).round(9), range(3000)), reverse=True
        ):
            oid_counts[oid := 0 if row_id > 1000 else max(row_id % 60, 20)] += 1
            expected += [row_id] * (oid_counts[oid] <= 2)
        assert [neighbour.row_id for neighbour in query.found] == expected[:4]


def test_duplicate_vectors_are_pruned_before_broadcast_size_check(spark, monkeypatch):
    monkeypatch.setattr(search, "MAX_BROADCAST_ROWS", 10)
    training_df = make_vectors_df(spark, np.tile(np.eye(TERMS)[:2], (50, 1)))
    index = search.exact_index(training_df, 3, search.Size.of(training_df))
    [result] = index.with_neighbours(
        training_df.filter("row_id = 0"), "found"
    ).collect()
    assert isinstance(index, BroadcastIndex)
    assert [neighbour.row_id for neighbour in result.found] == [98, 96, 94]


def test_match_stats_equal_brute_force_when_concepts_span_pages(spark, tiny_pages):
    training = random_vectors(3, 600)
    queries = random_vectors(4, 150)
    expected = []
    for query_id, scores in enumerate((queries @ training.T).round(9)):
        matches = np.flatnonzero(scores >= 0.3)
        concepts = {max(row_id % 60, 20) for row_id in matches}
        expected.append(
            (
                query_id,
                len(matches),
                len(concepts),
                float(scores[matches].sum()),
                float(scores.max()),
            )
        )
    assert_same_rows(
        reach.compute_match_stats(
            make_vectors_df(spark, queries).drop("oc_id"),
            make_vectors_df(spark, training),
            0.3,
        ),
        expected,
    )


def test_only_pairs_that_share_a_term_are_scored():
    training = name_like_vectors(3, 2000, 4, 5000)
    queries = name_like_vectors(4, 300, 4, 5000)
    scored_pairs = [
        pair
        for query, row, _ in matrices.iter_overlapping_pairs(queries, training)
        for pair in zip(query, row)
    ]
    query_terms, training_terms = (
        list(enumerate(map(set, side.field("terms").to_pylist())))
        for side in (queries, training)
    )
    assert scored_pairs == [
        (query, row)
        for query, terms in query_terms
        for row, row_terms in training_terms
        if terms & row_terms
    ]
    assert len(scored_pairs) < 0.01 * len(queries) * len(training)


@pytest.mark.parametrize(("terms", "vocabulary"), [(6, 5000), (40, 5000), (6, 200_000)])
def test_approximate_search_meets_recall_target_scanning_under_10_percent_of_rows(
    spark, terms, vocabulary
):
    training = name_like_vectors(5, 45_000, terms, vocabulary)
    queries = name_like_vectors(6, 100, terms, vocabulary)
    assert approximate.DRAWS * approximate.VECTORS_PER_PAGE < len(training) / 10
    index = search.build_approximate_index(
        spark.createDataFrame(with_row_ids(training)), 3
    )
    results = index.with_neighbours(
        spark.createDataFrame(with_row_ids(queries)), "found"
    ).collect()
    [(query_ids, _, scores)] = matrices.iter_overlapping_pairs(queries, training)
    hits = [
        neighbour.similarity >= np.sort(scores[query_ids == row.row_id])[-3]
        for row in results
        for neighbour in row.found
    ]
    assert np.mean(hits) >= 0.9


def test_approximate_search_reports_true_similarity_for_padding_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(approximate, "VECTORS_PER_PAGE", 1)
    monkeypatch.setattr(approximate, "DRAWS", 1)
    training = np.vstack([random_vectors(7, 50), np.full((3, TERMS), TERMS**-0.5)])
    queries = random_vectors(8, 50)
    results = (
        search.build_approximate_index(make_vectors_df(spark, training), 3)
        .with_neighbours(make_vectors_df(spark, queries), "found")
        .collect()
    )
    for row in results:
        true_similarities = (
            training[[neighbour.row_id for neighbour in row.found]]
            @ queries[row.row_id]
        )
        assert len(row.found) == 3
        assert [neighbour.similarity for neighbour in row.found] == pytest.approx(
            true_similarities
        )


def test_approximate_search_does_not_depend_on_partitioning_or_on_other_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(approximate, "VECTORS_PER_PAGE", 4)
    training_df = make_vectors_df(spark, random_vectors(5, 300))
    query_df = make_vectors_df(spark, random_vectors(6, 200))
    expected = (
        search.build_approximate_index(training_df, 3)
        .with_neighbours(query_df, "found")
        .filter("row_id < 80")
        .collect()
    )
    with settings(spark, NO_COALESCE_CONF):
        index = search.build_approximate_index(training_df.repartition(5), 3)
        assert sorted(
            index.with_neighbours(query_df.filter("row_id < 80"), "found").collect()
        ) == sorted(expected)
