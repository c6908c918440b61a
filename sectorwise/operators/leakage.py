"""Train/test split diagnostics: classes too small to stratify, groups with conflicting labels, and data leakage.

The inputs are rows from :func:`sectorwise.operators.splits.with_group_keys`.
"""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
)

from sectorwise.functions.labels import LEVELS, explode_levels
from sectorwise.operators.graphs import connected_components
from sectorwise.operators.skew import skew_join
from sectorwise.operators.splits import (
    MIN_UNITS,
    SEED,
    TEST_FRACTION,
    Split,
    stratified_split,
)
from sectorwise.runtime import materialize, stage

_KEY_KINDS = {"concept": "string(oc_id)", "group": "group_key", "name": "normalized"}


def with_group_size(df: DataFrame) -> DataFrame:
    """Return each row's ``row_id`` and ``group_key``, with the group's row count as ``group_size``."""
    keys_df = materialize(df.select("row_id", "group_key"))
    sizes_df = keys_df.groupBy("group_key").agg(count("*").alias("group_size"))
    return skew_join(keys_df, sizes_df, "group_key", "inner").select(
        "row_id", "group_key", "group_size"
    )


def count_units_by_industry(df: DataFrame) -> DataFrame:
    """Count units and rows per split strategy and industry, and flag those with at least ``MIN_UNITS`` units."""
    unpivot_sql = """stack(3, 'row', if(oc_id IS NULL, NULL, string(row_id)),
                              'concept', string(oc_id),
                              'group', group_key) AS (split_kind, unit)"""
    counts_df = materialize(
        df.selectExpr("row_id", "industry", unpivot_sql)
        .filter("unit IS NOT NULL")
        .groupBy("split_kind", "unit", "industry")
        .agg(F.min("row_id").alias("first_row"), count("*").alias("row_count"))
    )
    units_df = counts_df.groupBy("split_kind", "unit").agg(
        min_by("industry", "first_row").alias("industry")
    )
    return (
        counts_df.unionByName(units_df, allowMissingColumns=True)
        .groupBy("split_kind", "industry")
        .agg(
            expr("count_if(row_count IS NULL) AS unit_count"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn("kept", col("unit_count") >= MIN_UNITS)
    )


def find_mixed_label_groups(df: DataFrame) -> DataFrame:
    """Return the groups with conflicting labels at any level, with their first and most frequent industry."""
    industry_filter = "FILTER (WHERE level = 'Industry')"
    return (
        df.select("group_key", "row_id", explode_levels(label="{label}"))
        .groupBy("group_key", "level", "label")
        .agg(count("*").alias("size"), F.min("row_id").alias("first_row"))
        .groupBy("group_key")
        .agg(
            expr(f"sum(size) {industry_filter} AS row_count"),
            *[
                expr(f"count_if(level = '{level}') AS {label}_count")
                for level, label in LEVELS.items()
            ],
            expr(f"min_by(label, first_row) {industry_filter} AS first_industry"),
            expr(
                f"min_by(label, struct(-size, label)) {industry_filter} AS top_industry"
            ),
            expr(
                f"sum(size) {industry_filter} - min_by(size, first_row) {industry_filter} AS dissenting_rows"
            ),
        )
        .filter(" OR ".join(f"{label}_count > 1" for label in LEVELS.values()))
    )


def compute_overlap(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Count the train keys, test keys, shared keys and leaked test rows for concepts, groups and names."""
    stack_args = ", ".join(f"'{kind}', {key}" for kind, key in _KEY_KINDS.items())
    key_stats_df = (
        train_df.withColumn("is_test", lit(False))
        .unionByName(test_df.withColumn("is_test", lit(True)))
        .selectExpr(
            "is_test", f"stack({len(_KEY_KINDS)}, {stack_args}) AS (key_kind, key)"
        )
        .filter("key IS NOT NULL")
        .groupBy("key_kind", "key")
        .agg(
            expr("bool_or(NOT is_test) AS in_train"),
            expr("count_if(is_test) AS test_rows"),
        )
    )

    # Use a global aggregation so that a kind with no keys still produces a row of zeros.
    def build_agg_sql(kind: str) -> str:
        is_kind = f"key_kind = '{kind}'"
        return f"""struct('{kind}' AS key_kind,
                          count_if({is_kind} AND in_train) AS train_keys,
                          count_if({is_kind} AND test_rows > 0) AS test_keys,
                          count_if({is_kind} AND in_train AND test_rows > 0) AS shared_keys,
                          coalesce(sum(test_rows) FILTER (WHERE {is_kind} AND in_train), 0) AS leaked_test_rows)"""

    return key_stats_df.selectExpr(
        f"array({', '.join(map(build_agg_sql, _KEY_KINDS))}) AS kinds"
    ).select(inline("kinds"))


def with_leakage_type(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``exposure``, each test row's overlap with training: 'same_concept', else 'same_name', else 'unseen'."""
    for join_key in ("oc_id", "normalized"):
        train_keys_df = (
            train_df.select(join_key)
            .distinct()
            .withColumn(f"seen_{join_key}", lit(True))
        )
        test_df = skew_join(materialize(test_df), train_keys_df, join_key)
    leakage_sql = "CASE WHEN seen_oc_id THEN 'same_concept' WHEN seen_normalized THEN 'same_name' ELSE 'unseen' END"
    return test_df.withColumn("exposure", expr(leakage_sql)).drop(
        "seen_oc_id", "seen_normalized"
    )


def find_linked_groups(df: DataFrame) -> DataFrame:
    """Group rows into connected components, linked by a shared concept or the same non-empty normalized name.

    To reduce the graph size first, each split group is collapsed into one node identified by its minimum ``row_id``,
    and groups that share a name are connected to the smallest such node rather than pairwise.
    """
    is_isolated = "oc_id IS NULL AND normalized = ''"
    rows_df = materialize(
        df.selectExpr(
            "row_id",
            "oc_id",
            "normalized",
            f"if({is_isolated}, concat('row::', row_id), group_key) AS unit",
        )
    )
    units_df = materialize(
        rows_df.groupBy("unit").agg(
            F.min("row_id").alias("node"),
            count("*").alias("size"),
            expr("count(oc_id) > 0 AS is_concept"),
        )
    )
    names_df = (
        rows_df.filter("normalized != ''").select("unit", "normalized").distinct()
    )
    node_names_df = materialize(
        skew_join(
            names_df,
            units_df.select("unit", "node"),
            "unit",
            "inner",
            row_id="normalized",
        )
    )
    min_nodes_df = node_names_df.groupBy("normalized").agg(F.min("node").alias("other"))
    edges_df = skew_join(
        node_names_df, min_nodes_df, "normalized", "inner", row_id="node"
    ).select("node", "other")

    components_df = materialize(
        units_df.join(connected_components(edges_df), "node", "left").withColumn(
            "group_id", coalesce("root", "node")
        )
    )
    totals_df = components_df.groupBy("group_id").agg(
        F.sum("size").alias("row_count"), count_if("is_concept").alias("concept_count")
    )
    groups_df = skew_join(
        components_df.select("unit", "group_id"),
        totals_df,
        "group_id",
        "inner",
        row_id="unit",
    )
    return skew_join(
        rows_df.select("row_id", "unit"), groups_df, "unit", "inner"
    ).select("row_id", "group_id", "row_count", "concept_count")


def split_by_linked_group(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Split by the groups from :func:`find_linked_groups`, so train and test share no concept or non-empty name."""
    df = materialize(df)
    grouped_df = df.join(find_linked_groups(df).select("row_id", "group_id"), "row_id")
    staged_df = stage(
        grouped_df.withColumn("normalized", expr("nullif(normalized, '')")).drop(
            "group_key"
        )
    )
    return replace(
        stratified_split(staged_df, "group_id", test_fraction, seed),
        apart=("oc_id", "normalized"),
    )
