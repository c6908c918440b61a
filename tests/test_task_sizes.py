"""Tests that task sizes stay bounded in large searches, using synthetic names and vectors."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, spark_partition_id

from sectorwise import search
from sectorwise.runtime import stage, get_task_count
from sectorwise.search import pages, postings
from sectorwise.search.finder import Quota
from tests.support import assert_same_rows, settings
from tests.test_postings_growth import make_shared_term_vectors
from tests.test_search_costs import collect_neighbours
from tests.test_stored_search import vectors


def max_partition_rows(df) -> int:
    return (
        df.select(spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_task_size_stays_bounded_as_queries_per_page_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(postings, "ROWS_PER_TASK", 1000, raising=False)
    training = make_shared_term_vectors(spark, 100, 2)
    index = search.PostingsIndex.write(training, Quota(3), str(tmp_path))
    for count in (250, 1000):
        queries = make_shared_term_vectors(spark, count, 1)
        pairs = index.pairs_on(
            stage(
                queries.selectExpr(
                    "string(row_id) AS _query", "vector AS asked", "0L AS page"
                )
            )
        )
        assert pairs.count() == 3 * count and max_partition_rows(pairs) <= 1000
    assert collect_neighbours(index, queries) == collect_neighbours(
        search.BroadcastIndex(training, Quota(3)), queries
    )


def test_task_size_stays_bounded_as_page_count_grows(spark, monkeypatch):
    monkeypatch.setattr(pages, "VECTORS_PER_TASK", 200, raising=False)

    def select_row_ids(_, page):
        return pa.table({"row_id": page["row_id"]})

    for count in (100 * get_task_count(spark), 600 * get_task_count(spark)):
        training = make_shared_term_vectors(spark, count, 2)
        queries = training.where("row_id % 5 = 0").withColumnRenamed("row_id", "_query")
        page_reads = queries.selectExpr("_query", "_query DIV 5 AS page")
        page_assignments = training.selectExpr("row_id", "row_id DIV 5 AS page")
        scored = pages.score_pages(
            page_reads,
            queries,
            page_assignments,
            training,
            select_row_ids,
            "row_id bigint",
        )
        assert (
            sorted(row.row_id for row in scored.collect()) == list(range(count))
            and max_partition_rows(scored) < 400
        )


def test_search_over_many_pages_aggregates_only_requested_pages(spark, tmp_path):
    vector_sql = "struct(array(int(id % 600), 600) AS terms, array(0.8D, 0.6D) AS weights) AS vector"
    training = stage(spark.range(3000).selectExpr("id AS row_id", vector_sql))
    index = search.PostingsIndex.write(training, Quota(3), str(tmp_path))
    rare_term_postings = index.postings.where(
        "row_id < 600 AND shiftright(page, 32) < 600"
    )
    pairs = index.pairs_on(
        stage(
            rare_term_postings.selectExpr(
                "string(row_id) AS _query", "vector AS asked", "page"
            )
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(pairs.collect()) == 3 * 600 and postings.MAX_NAMED_PAGES < 600
    plan_node = pairs._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "ObjectHashAggregate":
        plan_node = plan_node.children().last()
    assert plan_node.children().last().metrics().apply("numOutputRows").value() == 600


def test_bucket_size_stays_bounded_as_name_length_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(postings, "BYTES_PER_BUCKET", 200_000, raising=False)
    for length in (10, 1000):
        training = vectors(spark, 1, 400, 4, 5000).withColumn(
            "name_org", lit("x" * length)
        )
        index = search.PostingsIndex.write(
            training, Quota(3), str(tmp_path / str(length))
        )
        sizes = (
            index.postings.groupBy(input_file_name())
            .agg(F.sum(F.length("name_org")))
            .collect()
        )
        assert max(size for _, size in sizes) < 1.5 * 200_000


def test_page_is_pruned_to_top_candidates_before_sorting_full_rows(spark, tmp_path):
    index = search.PostingsIndex.write(
        make_shared_term_vectors(spark, 10, 2), Quota(3), str(tmp_path)
    )
    # The third and fourth scores tie after rounding, so both must be kept.
    weights_sql = "concat(array(0.9D, 0.8D, 0.7000000004D, 0.6999999996D), array_repeat(0.5D, 1000))"
    member_sql = "struct(1D AS _tail, struct(array(0) AS terms, array(weight) AS weights) AS vector, at AS row_id)"
    page = spark.range(1).selectExpr(
        f"transform({weights_sql}, (weight, at) -> {member_sql}) AS members",
        "struct(array(0) AS terms, array(1D) AS weights) AS asked",
        "1D AS _tail",
        "CAST(array() AS array<int>) AS _rarer",
    )
    top_row_ids = page.selectExpr(
        *[f"{index._leading_sql(threshold)}.row_id" for threshold in ("0D", "0.8D")]
    ).first()
    assert top_row_ids == ([0, 1, 2, 3], [0, 1])
