"""Tests that compact vectors reduce shuffle and storage size without changing results. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from sectorwise import search
from sectorwise.models.level_knn import LevelModel
from sectorwise.search import compact, matrices, routed
from sectorwise.search.finder import Quota
from tests.test_models import LABELED_SCHEMA
from tests.test_search import SCHEMA, make_vectors_df
from tests.test_search_costs import collect_neighbours, measure_shuffles


@pytest.fixture(scope="module")
def space(spark):
    rng = np.random.default_rng(1)
    syllables = [
        prefix + suffix
        for prefix in ("k", "br", "v", "th", "m")
        for suffix in ("ol", "an", "ev", "ur", "i")
    ]
    names = [" ".join(map("".join, rng.choice(syllables, (4, 3)))) for _ in range(2000)]
    labeled_df = spark.createDataFrame(
        [(i, name, i, "b", "g", "i") for i, name in enumerate(names)], LABELED_SCHEMA
    )
    return LevelModel.fit(labeled_df, []).materialized().char


def total_bytes(shuffle_writes: list[tuple[int, int]]) -> int:
    return sum(size for _, size in shuffle_writes)


def test_compact_char_index_reduces_shuffle_and_storage_bytes(
    spark, space, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    _, plain_shuffles = measure_shuffles(
        spark, lambda: search.save_index(space.vectors, 3, str(tmp_path / "plain"))
    )
    _, saved_shuffles = measure_shuffles(
        spark, lambda: space.save_index(str(tmp_path / "saved"), is_wanted=True)
    )
    temp_index, temp_shuffles = measure_shuffles(spark, lambda: space.index)
    index_dirs = (tmp_path / "plain", tmp_path / "saved", Path(temp_index.folder))
    plain_size, *compact_sizes = (
        sum(file.stat().st_size for file in index_dir.rglob("*.parquet"))
        for index_dir in index_dirs
    )
    space.release()
    assert (
        max(total_bytes(saved_shuffles), total_bytes(temp_shuffles))
        < 0.5 * total_bytes(plain_shuffles)
        and max(compact_sizes) < 0.7 * plain_size
    )


@pytest.mark.parametrize("terms", [60, 2**15 + 1])
def test_compact_round_trip_preserves_weights(spark, terms):
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 8, terms).tolist()
    counts = np.zeros((20, terms))
    counts[1:, -60:] = rng.choice(4, (19, 60))
    weights = counts * idf / 97
    compact_df = compact.compact_vectors(
        make_vectors_df(spark, weights).union(
            spark.createDataFrame([(20, None, None)], SCHEMA)
        ),
        idf,
    )
    restored, compacted = (
        df.sort("row_id").toArrow()["vector"]
        for df in (compact.restore_vectors(compact_df, idf), compact_df)
    )
    assert restored[20].as_py() is compacted[20].as_py() is None
    for actual in (restored[:20], compact.restore_arrow_vectors(compacted[:20], idf)):
        assert np.allclose(
            matrices.to_dense(matrices.entries(actual), terms),
            weights,
            rtol=2e-15,
            atol=0,
        )


@pytest.mark.parametrize(
    "kind", [search.BroadcastIndex, search.PostingsIndex, search.RoutedIndex]
)
def test_compact_vectors_preserve_similarities_for_all_index_types(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(routed, "SHARD_ROWS", 40)
    monkeypatch.setattr(
        search, "MAX_BROADCAST_ROWS", 399 if kind is search.BroadcastIndex else 0
    )
    monkeypatch.setattr(
        search, "MAX_TERMS_FOR_POSTINGS", 60 if kind is search.PostingsIndex else 0
    )
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 8, 60)
    weights = rng.choice(3, (130, 60), p=[0.8, 0.15, 0.05]) * idf
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    training_df = make_vectors_df(spark, np.tile(weights[30:], (4, 1)))
    queries_df = make_vectors_df(spark, weights[:40])
    index = search.exact_index(
        training_df, 3, search.Size.of(training_df), idf=idf.tolist()
    )
    assert isinstance(index, kind)
    assert collect_neighbours(index, queries_df) == collect_neighbours(
        search.BroadcastIndex(training_df, Quota(3)), queries_df
    )


def test_query_vectors_are_shuffled_in_compact_form(spark, space, tmp_path):
    search.save_index(space.vectors, 3, str(tmp_path / "plain"))
    space.save_index(str(tmp_path / "saved"), is_wanted=True)
    plain_index, compact_index = (
        search.load_index(spark, str(tmp_path / name)) for name in ("plain", "saved")
    )
    queries_df = space.vectors.select("row_id", "vector")
    expected, plain_shuffles = measure_shuffles(
        spark, lambda: collect_neighbours(plain_index, queries_df)
    )
    actual, compact_shuffles = measure_shuffles(
        spark, lambda: collect_neighbours(compact_index, queries_df)
    )
    assert actual == expected and total_bytes(compact_shuffles) < 0.6 * total_bytes(
        plain_shuffles
    )
