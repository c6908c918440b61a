"""Iterative graph algorithms. Each iteration is persisted, and the iteration count is logarithmic in path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from sectorwise.operators.skew import skew_join
from sectorwise.runtime import stage, stage_narrow


def connected_components(undirected_df: DataFrame) -> DataFrame:
    """Given undirected edges ``node, other``, map each ``node`` to its component's smallest node, ``root``.

    Root nodes get no output row. Alternates large-star and small-star steps (Kiveris et al., SoCC 2014), which
    never increase the edge count, until every component is a star centred on its root.
    """
    directed_df = undirected_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges_df = stage_narrow(directed_df.filter("node != root").distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = stage_narrow(_small_star(stage_narrow(_large_star(edges_df))))
    return edges_df


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    parents_df = _get_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return skew_join(edges_df, parents_df, "root", row_id="node").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_join(
        edges_df, _get_min_neighbours(edges_df), "node", "inner", row_id="root"
    )
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    nodes_df = edges_df.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    return (
        nodes_df.groupBy("id")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def resolve_merges(concepts_df: DataFrame) -> DataFrame:
    """Resolve each concept's ``merged_into`` chain, returning ``oc_id, final_oc_id, hops, status``.

    The status is 'resolved' if the chain ends at an unmerged concept, 'dangling' if it references an unknown
    concept, and 'cycle' if it never terminates. Uses pointer jumping: each iteration extends an unresolved path
    with the path of the concept it has reached, doubling its length. While any path can still terminate, at
    least one does per iteration, so an iteration without progress means only cycles remain.
    """
    first_target = min_by("merged_into", "row_id").alias("target")
    merges_df = stage(
        concepts_df.filter("oc_id IS NOT NULL").groupBy("oc_id").agg(first_target)
    )
    known_ids_df = merges_df.selectExpr("oc_id AS target", "true AS is_known")
    status_sql = "CASE WHEN target IS NULL OR target = oc_id THEN 'resolved' WHEN is_known IS NULL THEN 'dangling' END"
    paths_df = stage(
        skew_join(merges_df, known_ids_df, "target", row_id="oc_id")
        .withColumn("status", expr(status_sql))
        .selectExpr(
            "oc_id",
            "if(status IS NULL, target, oc_id) AS reached",
            "int(status IS NULL) AS hops",
            "status",
        )
    )

    prev_unresolved_count = None
    while (unresolved_count := paths_df.filter("status IS NULL").count()) not in (
        0,
        prev_unresolved_count,
    ):
        next_df = paths_df.selectExpr(
            "oc_id AS reached", "struct(reached, hops, status) AS onward"
        )
        extended_df = skew_join(
            paths_df.filter("status IS NULL"),
            next_df,
            "reached",
            "inner",
            row_id="oc_id",
        ).selectExpr(
            "oc_id", "onward.reached", "hops + onward.hops AS hops", "onward.status"
        )
        paths_df = stage(paths_df.filter("status IS NOT NULL").unionByName(extended_df))
        prev_unresolved_count = unresolved_count

    return paths_df.selectExpr(
        "oc_id",
        "if(status IS NULL, NULL, reached) AS final_oc_id",
        "if(status IS NULL, NULL, hops) AS hops",
        "coalesce(status, 'cycle') AS status",
    )
