"""Tests that stratified splits preserve proportions, keep each unit's rows together and are deterministic."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from sectorwise.operators import leakage, splits
from sectorwise.plans import splitting, splitting_sql
from sectorwise.sources.tables import read_labeled, read_stop_words
from tests.support import NO_COALESCE_CONF, assert_same_rows, connect_duckdb, settings


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "unit"),
    [
        (splitting.split_by_row, "row_id"),
        (splitting.split_by_concept, "oc_id"),
        (splitting.split_by_group, "group_key"),
        (splitting.split_by_linked_group, "group_id"),
    ],
)
def test_split_allocates_whole_units_proportionally_per_stratum(
    spark, request, tables, query, unit
):
    data_dir = request.getfixturevalue(tables)
    eligibility_filter = "true" if unit.startswith("group") else "oc_id IS NOT NULL"
    grouped_sql = f"{splitting_sql.keyed_rows()} JOIN ({splitting_sql.LINKED_SPLIT_GROUPS}) USING (row_id)"
    candidates_sql = f"SELECT row_id, {unit}, industry FROM {grouped_sql} WHERE {eligibility_filter} ORDER BY row_id"
    candidates = connect_duckdb(data_dir).sql(candidates_sql).fetchall()
    stratum_by_unit = {key: industry for _, key, industry in reversed(candidates)}
    sizes = {
        industry: size
        for industry, size in Counter(stratum_by_unit.values()).items()
        if size >= 2
    }
    n_units = sum(sizes.values())

    rows = query(spark, data_dir).collect()
    expected_ids = [
        row_id
        for row_id, key, industry in candidates
        if industry in sizes and stratum_by_unit[key] in sizes
    ]
    assert sorted(row.row_id for row in rows) == expected_ids
    assert all(row[-2] == stratum_by_unit[row[unit]] for row in rows)

    train, test = (
        {row[unit] for row in rows if row.side == side} for side in ("train", "test")
    )
    assert not train & test
    assert (len(test), len(train)) == (
        math.ceil(n_units / 5),
        n_units - math.ceil(n_units / 5),
    )
    test_counts = Counter(stratum_by_unit[key] for key in test)
    assert all(
        abs(test_counts[industry] - Fraction(size * len(test), n_units)) < 1
        for industry, size in sizes.items()
    )


def test_split_depends_on_seed_but_not_on_order_or_partitioning(spark, sample_dir):
    labeled = read_labeled(spark, sample_dir)
    baseline = splits.by_row(labeled)
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            splits.by_row(labeled.repartition(5).sortWithinPartitions("name_org")).rows,
            baseline.rows,
        )

    reseeded = splits.stratified_split(
        baseline.rows.select("row_id", "industry"), "row_id", seed=43
    )
    assert (
        reseeded.test.join(baseline.test, "row_id").count() < baseline.test.count() / 2
    )


def test_linked_group_split_prevents_leakage_and_report_detects_it(spark, sample_dir):
    keyed = splits.with_group_keys(
        read_labeled(spark, sample_dir), read_stop_words(spark, sample_dir)
    )
    split = leakage.split_by_linked_group(keyed, Fraction(1, 3), seed=7)
    report = split.checked_report()
    assert report["test_units"] == math.ceil(
        (report["train_units"] + report["test_units"]) / 3
    )
    train = split.train.collect()
    test = split.test.collect()
    for column in ("oc_id", "normalized"):
        assert {row[column] for row in train} & {row[column] for row in test} <= {None}
    with pytest.raises(RuntimeError, match="values of normalized are on both sides"):
        splits.Split(
            split.rows.withColumn("normalized", lit("same")), split.unit, split.apart
        ).checked_report()


def test_summary_counts_match_split_results(spark, odd_dir):
    summary = {
        row.split_kind: row for row in splitting.split_summary(spark, odd_dir).collect()
    }
    totals_sql = f"SELECT split_kind, sum(row_count), count(*) FILTER (NOT kept) FROM ({splitting_sql.RARE_INDUSTRIES})"
    for kind, n_candidates, n_removed in (
        connect_duckdb(odd_dir).sql(f"{totals_sql} GROUP BY split_kind").fetchall()
    ):
        counts = Counter(
            row.side
            for row in getattr(splitting, f"split_by_{kind}")(spark, odd_dir).collect()
        )
        row = summary.pop(kind)
        assert (row.train_rows, row.test_rows, row.units_on_both_sides) == (
            counts["train"],
            counts["test"],
            0,
        )
        assert (row.industries_removed, row.rows_left_out) == (
            n_removed,
            n_candidates - counts.total(),
        )
    assert not summary


def test_rare_industries_and_their_units_are_excluded_and_reported(spark):
    rows = [(n, n, "common") for n in range(10)] + [
        (10, 99, "rare"),
        (11, 99, "common"),
        (12, 0, "stray"),
    ]
    candidates = spark.createDataFrame(rows, ["row_id", "oc_id", "industry"])
    split = splits.stratified_split(candidates, "oc_id", Fraction(1, 4))
    assert split.checked_report() == {
        "unit": "oc_id",
        "industries_removed": 2,
        "rows_left_out": 3,
        "train_rows": 7,
        "test_rows": 3,
        "train_units": 7,
        "test_units": 3,
        "units_on_both_sides": 0,
    }
    assert_same_rows(
        split.left_out(), [("rare", True, 1), ("stray", True, 1), ("common", False, 1)]
    )
    with pytest.raises(RuntimeError, match="both sides"):
        splits.Split(split.rows.withColumn("oc_id", lit(1)), "oc_id").checked_report()
