"""How postings pages, and therefore the row count of their join, scale with index size. Uses synthetic vectors."""

from __future__ import annotations

from sectorwise import search
from sectorwise.runtime import materialize
from sectorwise.search import postings
from sectorwise.search.finder import Quota
from tests.test_search_costs import collect_neighbours, measure_shuffles


def make_shared_term_vectors(spark, count: int, other_term: int):
    """Build unit vectors with term 0 and one other term, so that no score bound can prune term 0's postings."""
    angle = f"0.5 + id / {count}"
    vector_expr = f"struct(array(0, {other_term}) AS terms, array(cos({angle}), sin({angle})) AS weights) AS vector"
    return materialize(
        spark.range(count, numPartitions=2).selectExpr("id AS row_id", vector_expr)
    )


def test_shuffled_rows_at_most_double_when_postings_grow_eightfold(spark, tmp_path):
    query_df = make_shared_term_vectors(spark, 50, 1)
    shuffle_row_counts = []
    for count in (1024, 8192):
        training_df = make_shared_term_vectors(spark, count, 2)
        index = search.PostingsIndex.write(
            training_df, Quota(3), str(tmp_path / str(count))
        )
        actual, shuffle_writes = measure_shuffles(
            spark, lambda: collect_neighbours(index, query_df)
        )
        assert actual == collect_neighbours(
            search.BroadcastIndex(training_df, Quota(3)), query_df
        )
        shuffle_row_counts.append(sum(row_count for row_count, _ in shuffle_writes))
    assert shuffle_row_counts[1] <= 2 * shuffle_row_counts[0]


def test_page_size_doubling_is_capped_and_directory_lists_each_page_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(postings, "PAGE_DOUBLINGS", 2)
    index = search.PostingsIndex.write(
        make_shared_term_vectors(spark, 2048, 2), Quota(3), str(tmp_path)
    )
    pages, sizes = zip(*sorted(index.postings.groupBy("page").count().collect()))
    assert [round(size / postings.POSTINGS_PER_PAGE) for size in sizes] == [
        1,
        1,
        2,
        4,
        4,
        4,
    ] * 2
    page_ranges = spark.read.parquet(str(tmp_path / "directory")).collect()
    assert (
        tuple(
            sorted(
                page for row in page_ranges for page in range(row.first, row.last + 1)
            )
        )
        == pages
    )


def test_postings_zero_out_weights_of_rarer_terms(spark, tmp_path):
    training_df = make_shared_term_vectors(spark, 300, 2)
    query_df = make_shared_term_vectors(spark, 20, 2)
    query_df = query_df.union(
        spark.sql("SELECT -1L, struct(array(2) AS terms, array(1D) AS weights)")
    )
    index = search.PostingsIndex.write(training_df, Quota(3), str(tmp_path))
    assert index.postings.selectExpr(
        "count(*)", "count_if(vector.weights[0] = 0)"
    ).first() == (600, 300)
    assert collect_neighbours(index, query_df) == collect_neighbours(
        search.BroadcastIndex(training_df, Quota(3)), query_df
    )
