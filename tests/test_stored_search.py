"""Tests for how much of a stored index a search scans, using synthetic names."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from sectorwise import search
from sectorwise.models.level_knn import LevelModel
from sectorwise.runtime import materialize, stage
from sectorwise.search import matrices, postings, routed, shard
from sectorwise.search.finder import Quota
from sectorwise.search.postings import PostingsIndex
from sectorwise.search.routed import RoutedIndex
from sectorwise.search.stored import select_top_matches
from tests.support import settings
from tests.test_models import LABELED_SCHEMA
from tests.test_search import name_like_vectors, with_row_ids


def vectors(spark, *vector_args):
    return materialize(
        spark.createDataFrame(
            with_row_ids(name_like_vectors(*vector_args))
        ).repartition(4)
    )


@pytest.mark.parametrize("floor", [0.3, 0.55, 0.8])
def test_two_pass_shard_search_returns_each_match_exactly_once(monkeypatch, floor):
    monkeypatch.setattr(shard, "BLOCK_ROWS", 32)
    monkeypatch.setattr(shard, "CELL_ROWS", 8)
    training = name_like_vectors(5, 600, 3, 40)
    queries = name_like_vectors(6, 100, 4, 40)
    blocks = shard.split_into_blocks(
        with_row_ids(training).to_struct_array().combine_chunks()
    )
    batch = pa.record_batch(
        {"_query": range(100), "vector": queries, "reached": [0.0] * 100}
    )
    first_pass, second_pass = (
        shard.search_shard(batch, blocks, Quota(600), *bounds)[0]
        for bounds in ((floor, 99), (0, floor))
    )
    [(query, row, _)] = matrices.iter_overlapping_pairs(queries, training)
    actual = [
        (match["_query"], match["row_id"])
        for match in first_pass.to_pylist() + second_pass.to_pylist()
    ]
    assert (
        sorted(actual) == list(zip(query, row))
        and max(second_pass["similarity"].to_pylist()) < floor
    )


def test_scored_pairs_grow_under_20x_for_10x_training_rows_and_queries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(routed, "SHARD_ROWS", 1000)
    pair_counts = []
    for size in (3000, 30_000):
        training = vectors(spark, 1, size, 30, 5000)
        queries = vectors(spark, 2, size // 100, 30, 5000)
        index = RoutedIndex.write(training, Quota(3), str(tmp_path / str(size)))
        expected = search.BroadcastIndex(training, Quota(3)).with_neighbours(
            queries, "found"
        )
        assert sorted(index.with_neighbours(queries, "found").collect()) == sorted(
            expected.collect()
        )
        pair_counts.append(index.pairs.value)
    assert pair_counts[1] < 20 * pair_counts[0]


def test_query_with_close_matches_visits_few_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(routed, "SHARD_ROWS", 100)
    training = vectors(spark, 3, 4000, 30, 5000)
    index = RoutedIndex.write(training, Quota(1), str(tmp_path))
    [row] = index.with_neighbours(training.where("row_id = 7"), "found").collect()
    assert row.found == [(1.0, 7)] and index.layout["depth"] > 1
    assert index.visits.value <= 2 < len(list(tmp_path.glob("entries/node=*"))) / 20


def test_postings_join_avoids_python_udfs_and_postings_shuffle(spark, tmp_path):
    index = PostingsIndex.write(
        vectors(spark, 4, 3000, 5, 2000), Quota(3), str(tmp_path / "a b%")
    )
    page_reads = stage(
        index.postings.selectExpr("string(row_id) AS _query", "vector AS asked", "page")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = (
            select_top_matches(index.pairs_on(page_reads), index.quota)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "Bucketed: true" in plan
        and re.search(r"WindowGroupLimit.*Partial", plan)
        and page_reads.count() > 3000
    )
    assert re.findall(r"Exchange \w+\((\w+)", plan) == [
        "_query",
        "page",
    ] and not re.search("Python|Arrow|Pandas", plan)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("postings_")
    ]


@pytest.mark.parametrize("named_pages", [postings.MAX_NAMED_PAGES, 0])
def test_single_name_lookup_scans_under_10_percent_of_postings(
    spark, many_names, monkeypatch, named_pages
):
    monkeypatch.setattr(postings, "MAX_NAMED_PAGES", named_pages)
    model = LevelModel.load(spark, many_names)
    scanned_counts = []
    on_pages = model.word.index.on_pages
    total_postings = model.word.index.postings.count()

    def on_pages_spy(page_ranges):
        scan = on_pages(page_ranges)
        scan.collect()
        scan_node = scan._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_counts.append(scan_node.metrics().apply("numOutputRows").value())
        return scan

    monkeypatch.setattr(model.word.index, "on_pages", on_pages_spy)
    for name in (
        "Place17 Trade3 Inc",
        "Unheard-of Inc",
        "Trade3 LLC",
        "Place1 Place2 Place3 Trade4 Ltd",
    ):
        scanned_counts.clear()
        model.word.look_up(model.training.single_text(name)).collect()
        assert 0 < sum(scanned_counts) < total_postings / 10


@pytest.fixture(scope="module")
def many_names(spark, tmp_path_factory) -> str:
    """Save a level model fitted on 20,000 names and return its directory.

    Each name has a rare word, a more common word and usually a legal form.
    """
    rng = random.Random(1)
    model_dir = str(tmp_path_factory.mktemp("many"))
    legal_forms = ["Inc", "Inc", "LLC", "Ltd", ""]
    names = [
        f"Place{rng.randrange(3000)} Trade{rng.randrange(100)} {rng.choice(legal_forms)}"
        for _ in range(20_000)
    ]
    labeled = spark.createDataFrame(
        [(n, name, n, "b", "g", "i") for n, name in enumerate(names)], LABELED_SCHEMA
    )
    LevelModel.fit(labeled, []).save(model_dir, for_lookups=True)
    return model_dir
