"""General-purpose operators: salted joins, row numbering, graphs, TF-IDF and metrics."""

from __future__ import annotations

import math
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from sectorwise.operators import graphs, metrics, ordering, skew
from sectorwise.operators.tfidf import TermRule, Vocabulary
from sectorwise.runtime import materialize, ensure_parallelism
from sectorwise.sources.tables import read_table
from tests.support import NO_COALESCE_CONF, assert_same_rows, settings


@pytest.fixture
def shuffled(spark):
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which 40% of the rows have key 0 and 40% have a null key."""
    key_expr = "CASE WHEN id % 5 < 2 THEN 0 WHEN id % 5 = 2 THEN id END AS key"
    return spark.range(5000).selectExpr("id AS row_id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, monkeypatch, shuffled, hot_rows, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 25)
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (-1, "e")],
        "key bigint, value string",
    )
    assert_same_rows(
        skew.skew_join(hot_rows, lookup_df, "key", how),
        hot_rows.join(lookup_df, "key", how),
    )


def test_skew_join_distributes_hot_and_null_keys_across_partitions(
    spark, monkeypatch, shuffled, hot_rows
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 25)
    joined_df = skew.skew_join(hot_rows, hot_rows.groupBy("key").count(), "key")
    sizes = [
        size
        for _, size, _ in joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("count"))
        .collect()
    ]
    assert max(sizes) < 0.2 * sum(sizes)


def test_many_to_many_join_is_salted_by_output_size(spark, monkeypatch, shuffled):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 500)
    left_df = spark.range(400).selectExpr("id AS a", "0 AS key")
    right_df = spark.range(100).selectExpr("id", "0 AS key")
    joined_df = skew.skew_join_many_to_many(
        materialize(left_df), materialize(right_df), "key", "a"
    )
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 40_000 and max(sizes) < 0.3 * sum(sizes)


def test_ensure_parallelism_never_reduces_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    for initial, expected in ((1, cores), (3 * cores, 3 * cores)):
        assert (
            ensure_parallelism(
                materialize(spark.range(1000, numPartitions=initial))
            ).rdd.getNumPartitions()
            == expected
        )


def test_row_numbers_and_running_counts_span_partitions(spark, shuffled):
    values = random.Random(1).sample(range(10**6), 2000)
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    numbered_df, total = ordering.add_global_row_number(df, ["value"], "number")
    assert total == len(values)
    assert_same_rows(numbered_df, zip(sorted(values), range(total)))

    counted_df = ordering.with_running_count(
        df, ["value"], expr("value % 3 = 0 AND value < 500000"), "before"
    )
    expected_counts = accumulate(
        (value % 3 == 0 and value < 500_000 for value in sorted(values)), initial=0
    )
    assert_same_rows(counted_df, zip(sorted(values), expected_counts))
    assert (
        ordering.add_global_row_number(df.filter("value < 0"), ["value"], "number")[1]
        == 0
    )


@pytest.mark.parametrize("spacing", [1, 10**9])
def test_row_number_by_key_matches_window_function_on_skewed_data(
    monkeypatch, shuffled, hot_rows, spacing
):
    monkeypatch.setattr(ordering, "MAX_WINDOW_BYTES", 0)
    df = hot_rows.dropna().withColumn("row_id", col("row_id") * spacing)
    expected = df.selectExpr(
        "key", "row_id", "row_number() OVER (PARTITION BY key ORDER BY row_id)"
    )
    assert_same_rows(
        ordering.with_row_number_by_key(df, "key", "row_id", "number"), expected
    )


def test_connected_components_of_long_path_large_star_and_cycle(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 50)
    nodes = random.Random(2).sample(range(-500, 500), 600)
    path = nodes[:100]
    star = nodes[100:590]
    cycle = nodes[590:599]
    isolated = nodes[599]
    edges = [
        *pairwise(path),
        *[(star[0], leaf) for leaf in star],
        *pairwise(cycle + cycle),
        (isolated, isolated),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(
            spark.createDataFrame(edges, "node bigint, other bigint")
        ),
        expected,
    )


def test_resolve_merges_follows_long_chains_and_detects_cycles(spark):
    merges = [(step, step + 1) for step in range(300)] + [
        (300, 999),
        (400, 401),
        (401, 400),
        (402, 400),
        (403, 403),
    ]
    rows = [(row_id, *merge) for row_id, merge in enumerate(merges)]
    concepts_df = spark.createDataFrame(rows, ["row_id", "oc_id", "merged_into"])
    expected = [(step, 300, 300 - step, "dangling") for step in range(301)] + [
        (403, 403, 0, "resolved")
    ]
    assert_same_rows(
        graphs.resolve_merges(concepts_df),
        expected + [(n, None, None, "cycle") for n in (400, 401, 402)],
    )


def test_vocabulary_document_frequency_bounds_max_terms_and_tfidf_weights(spark):
    texts = ["all bb bb bb cc", "all cc dd", "all ee", "all aa", "all"]
    df = spark.createDataFrame(list(enumerate(texts)), "row_id bigint, text string")

    def fit_terms(**kwargs):
        return sorted(
            Vocabulary.fit(df, "text", len(texts), TermRule(**kwargs))
            .entries["term"]
            .to_pylist()
        )

    assert fit_terms(max_terms=3) == ["aa", "bb", "cc"]
    assert fit_terms(min_df=2, max_df=1.0) == ["all", "cc"]
    assert fit_terms(max_df=1) == ["aa", "bb", "dd", "ee"]

    for sublinear, tf in ((True, 1 + math.log(3)), (False, 3)):
        bb = tf * (math.log(6 / 2) + 1)
        cc = math.log(6 / 3) + 1
        weights_df = Vocabulary.fit(
            df, "text", 5, TermRule(sublinear_tf=sublinear)
        ).weights(df, "text")
        expected = [
            (0, 1, "bb", 3, bb / math.hypot(bb, cc)),
            (0, 2, "cc", 1, cc / math.hypot(bb, cc)),
        ]
        assert_same_rows(weights_df.filter("row_id IN (0, 4)"), expected)


@pytest.mark.parametrize(
    "rule", [{"analyzer": "syllable"}, {"shortest": 3, "longest": 2}]
)
def test_invalid_term_settings_are_rejected(rule):
    with pytest.raises(ValueError):
        TermRule(**rule)


def test_macro_f1_includes_predicted_only_labels_but_not_null(spark):
    pairs = [("a", "a"), ("a", "b"), ("a", None), ("c", "c")]
    schema = (
        "model string, confidence double, business string, grp string, industry string, "
        + ", ".join(f"pred_{label} string" for label in ("business", "grp", "industry"))
    )
    predictions_df = spark.createDataFrame(
        [("m", None, true, "g", "i", pred, "g", "x") for true, pred in pairs], schema
    )
    expected = [
        ("m", "Business", 4, 0.5, (0.5 + 0 + 1) / 3, 0.5, None),
        ("m", "Group", 4, 1.0, 1.0, 0.5, None),
        ("m", "Industry", 4, 0.0, 0.0, 0.5, None),
    ]
    assert_same_rows(metrics.compute_level_scores(predictions_df, "model"), expected)
