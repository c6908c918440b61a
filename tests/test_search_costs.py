"""What the searches for large training sets shuffle, sort and leave on disk. The vectors here are made up."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from sectorwise import search
from sectorwise.runtime import stage
from sectorwise.search import clusters, matrices, pages, routed
from sectorwise.search.finder import Quota
from sectorwise.search.postings import PostingsIndex
from sectorwise.search.routed import RoutedIndex
from tests.support import settings
from tests.test_search import make_vectors_df, name_like_vectors, with_row_ids
from tests.test_stored_search import vectors


def measure_shuffles(spark, action) -> tuple[object, list[tuple[int, int]]]:
    """The result of an action and, from its event log, the rows and bytes that each stage wrote to a shuffle."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    written = {}
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as folder:
        location = jvm.java.io.File(folder).toURI()
        log = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), location, conf
        )
        context.listenerBus().waitUntilEmpty()
        log.start()
        context.addSparkListener(log)
        try:
            result = action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(log)
            log.stop()
        for event in map(json.loads, Path(folder, "events").read_text().splitlines()):
            if task := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
                rows, size = written.get(event["Stage ID"], (0, 0))
                rows, size = (
                    rows + task["Shuffle Records Written"],
                    size + task["Shuffle Bytes Written"],
                )
                written[event["Stage ID"]] = rows, size
    return result, list(written.values())


def collect_neighbours(index, queries) -> list:
    return sorted(index.with_neighbours(queries, "found").collect())


def test_a_query_is_not_copied_to_the_shards_that_it_visits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(routed, "SHARD_ROWS", 150)
    training = vectors(spark, 1, 2000, 30, 5000)
    queries = vectors(spark, 2, 200, 30, 5000)
    index = RoutedIndex.write(training, Quota(3), str(tmp_path))
    found, written = measure_shuffles(spark, lambda: collect_neighbours(index, queries))
    assert found == collect_neighbours(
        search.BroadcastIndex(training, Quota(3)), queries
    )
    assert index.visits.value > 10 * 200 and max(rows for rows, _ in written) <= 3 * 200

    monkeypatch.setattr(routed, "BATCH_BYTES", 8000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_neighbours(index, queries) == found


def test_only_a_sample_of_a_node_is_sent_to_the_task_that_fits_its_centres(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(routed, "SHARD_ROWS", 11_000)
    grouped, sent = type(spark.range(1).groupBy()), []
    apply_in_arrow = grouped.applyInArrow

    def measured(groups, function, schema):
        if function.__name__ == "fit":
            sample_size, written = measure_shuffles(spark, groups._df.count)
            sent.append((sample_size, max(rows for rows, _ in written)))
        return apply_in_arrow(groups, function, schema)

    monkeypatch.setattr(grouped, "applyInArrow", measured)
    RoutedIndex.write(vectors(spark, 3, 12_000, 4, 5000), Quota(3), str(tmp_path))
    [(sample_size, shuffled)] = sent
    assert (
        sample_size == clusters.FAN_OUT * clusters._SAMPLES_PER_CENTROID
        and shuffled < 3 * sample_size
    )


def test_releasing_frees_the_disk_of_a_passing_index_but_keeps_a_saved_one(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(routed, "SHARD_ROWS", 250)
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    training = vectors(spark, 1, 300, 30, 5000)
    queries = vectors(spark, 2, 5, 30, 5000)
    monkeypatch.setattr(
        "sectorwise.runtime.shared_folder", lambda _: str(tmp_path / "shared")
    )
    index = search.exact_index(training, 3, search.Size.of(training))
    assert index.layout["depth"] and list(tmp_path.glob("shared/*")) == [
        Path(index.folder)
    ]

    search.load_index(spark, index.folder).release()
    assert collect_neighbours(index, queries) == collect_neighbours(
        search.BroadcastIndex(training, Quota(3)), queries
    )
    index.release()
    assert not list(tmp_path.glob("shared/*"))


@pytest.mark.parametrize("quota", [Quota(3), Quota(4, per_oid=2)])
def test_a_page_of_postings_gives_each_reader_only_its_best_rows(
    spark, tmp_path, quota
):
    training = vectors(spark, 4, 1000, 3, 20).selectExpr("*", "row_id % 3 AS oid")
    index = PostingsIndex.write(training, quota, str(tmp_path))
    reads = stage(
        index.postings.selectExpr(
            "concat(row_id, ' ', page) AS _query", "vector AS asked", "page"
        )
    )
    pairs = index.pairs_on(reads).toPandas()
    assert pairs.groupby("_query").size().max() == quota.k
    assert pairs.groupby(["_query", "oid"]).size().max() == (quota.per_oid or quota.k)
    assert (
        0
        < index.pairs_on(reads, "0.9D").count()
        == (pairs.similarity >= 0.9).sum()
        < len(pairs)
    )


def test_knowing_the_idf_shrinks_the_approximate_search_and_changes_no_answer(spark):
    rng = np.random.default_rng(1)
    idf = rng.uniform(1, 8, 500)
    weights = rng.choice(3, (1100, 500), p=[0.8, 0.19, 0.01]) * idf
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    training = make_vectors_df(spark, weights[100:])
    queries = make_vectors_df(spark, weights[:100])
    plain, large = measure_shuffles(
        spark,
        lambda: collect_neighbours(
            search.build_approximate_index(training, 3), queries
        ),
    )
    found, small = measure_shuffles(
        spark,
        lambda: collect_neighbours(
            search.build_approximate_index(training, 3, idf.tolist()), queries
        ),
    )
    assert found == plain and sum(size for _, size in small) < 0.75 * sum(
        size for _, size in large
    )


def test_a_page_returns_no_row_below_what_its_reader_has_found_already():
    page = with_row_ids(name_like_vectors(1, 200, 3, 20))
    readers = pa.table({"_query": [0, 1], "vector": name_like_vectors(2, 2, 3, 20)})
    everything = pages._top_k_on_page(readers, page, 20).to_pylist()
    to_beat = [match["similarity"] for match in everything if match["_query"] == 0][2]
    found = pages._top_k_on_page(
        readers.append_column("to_beat", [[to_beat, None]]), page, 20
    ).to_pylist()
    assert (
        found
        == [
            match
            for match in everything
            if match["_query"] or match["similarity"] >= to_beat
        ]
        != everything
    )


def test_the_pairs_of_common_terms_are_added_up_without_sorting_them(monkeypatch):
    known = name_like_vectors(1, 500, 3, 20)
    asked = name_like_vectors(2, 100, 3, 20)
    unique, sorted_sizes = np.unique, []
    monkeypatch.setattr(
        np,
        "unique",
        lambda values, **how: sorted_sizes.append(len(values)) or unique(values, **how),
    )
    [(query, row, scores)] = matrices.iter_overlapping_pairs(asked, known)
    expected = (
        matrices.to_dense(matrices.entries(asked), 20)
        @ matrices.to_dense(matrices.entries(known), 20).T
    )
    assert np.array_equal([query, row], expected.nonzero()) and np.allclose(
        scores, expected[query, row], 0, 1e-9
    )
    assert max(sorted_sizes, default=0) < len(scores)
