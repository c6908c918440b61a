"""Verification step of a similarity join: link sets by exact Jaccard similarity within each connected candidate group.

Most groups contain only a few texts and are compared in a single task. Larger groups are split into blocks, and each
task compares one pair of blocks (a *tile*). First, the group's *core* is identified: members so close to the group's
consensus set that any two of them are guaranteed to be linked. Only pairs involving the remaining members, the
*fringe*, need comparing, so a large cluster of near-duplicates takes linear time.

Pages that share only a template form a group with no core. Two fringe members can be linked only if they share enough
differences from the consensus. An outlier (role ``loner``) has mostly unique differences, so it is compared only with
the core, and such a group also takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, greatest, least, lit

from sectorwise.llm.chunks import (
    find_run_offsets,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from sectorwise.llm.shingles import shingle_sets, label_connected_components
from sectorwise.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    iter_text_chunks,
)
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import stage, stage_narrow

BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 19

_COLUMN_BATCH_SIZE = 2048
# Prevents floating-point rounding from dropping a pair that lies exactly on the threshold.
_ROUNDING_TOLERANCE = 1e-9


def block_fraction(num_shingles: Column) -> Column:
    """Return the fraction of a block's capacity used by a set with ``num_shingles`` shingles."""
    return least(lit(1.0), greatest(lit(1 / BLOCK_ROWS), num_shingles / BLOCK_SHINGLES))


def intersections(
    sets: list[np.ndarray], is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between left and right sets by multiplying binary incidence matrices.

    Entries that pair a set with itself are not meaningful.
    """
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    offsets = find_run_offsets(hashes[order])
    set_ids = offsets_to_segment_ids(
        sizes_to_offsets([len(shingles) for shingles in sets])
    )[order]
    is_shared = (
        (np.diff(offsets) > 1)
        & (segment_sums(is_left[set_ids], offsets) > 0)
        & (segment_sums(is_right[set_ids], offsets) > 0)
    )
    set_ids = set_ids[np.repeat(is_shared, np.diff(offsets))]
    offsets = sizes_to_offsets(np.diff(offsets)[is_shared])

    overlap = np.zeros((is_left.sum(), is_right.sum()))
    for start in range(0, len(offsets) - 1, _COLUMN_BATCH_SIZE):
        batch_offsets = offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        incidence[
            set_ids[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_segment_ids(batch_offsets),
        ] = 1
        overlap += incidence[is_left] @ incidence[is_right].T
    return overlap


def find_exact_links(members_df: DataFrame, words: int, threshold: float) -> DataFrame:
    """Link the sets within each group whose Jaccard similarity is at least ``threshold``.

    ``members_df`` is a materialized table of ``group, node, copies, share, text``, with one row per distinct set.

    Returns ``node, other, links``, possibly with several rows per node. A node's ``links`` sum to the total copies of
    all sets linked to it, and the ``node, other`` edges give the same connected components as the full set of links.
    """

    def compare_tile(tile: pa.Table) -> Columns:
        sets = shingle_sets(tile["text"].combine_chunks(), words)
        nodes, copies, block, low, high = (
            tile[name].to_numpy() for name in ("node", "copies", "block", "low", "high")
        )
        is_left = block == low
        is_right = block == high
        sizes = np.array([len(shingles) for shingles in sets])
        overlap = intersections(sets, is_left, is_right)
        is_link = overlap + _ROUNDING_TOLERANCE >= threshold * (
            sizes[is_left, None] + sizes[is_right] - overlap
        )
        left, right = np.nonzero(np.triu(is_link, 1) if low[0] == high[0] else is_link)
        left = np.flatnonzero(is_left)[left]
        right = np.flatnonzero(is_right)[right]
        links = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(nodes)
        ).astype(np.int64)
        roots = label_connected_components(nodes, left, right)
        return {
            "node": nodes[links > 0],
            "other": roots[links > 0],
            "links": links[links > 0],
        }

    large_groups_df = stage_narrow(
        members_df.groupBy("group")
        .agg(ceil(F.sum("share")).alias("blocks"))
        .filter("blocks > 1")
    )
    small_group_members_df = skew_join(
        members_df, large_groups_df, "group", "left_anti", row_id="node"
    )
    tiles_df = small_group_members_df.selectExpr(
        "group", "0L AS low", "0L AS high", "0L AS block", "node", "copies", "text"
    )
    schema = "node bigint, other bigint, links bigint"
    if large_groups_df.isEmpty():
        return map_groups(tiles_df, ["group"], compare_tile, schema)

    with_roles_df = _assign_member_roles(
        skew_join(members_df, large_groups_df, "group", "inner", row_id="node"),
        words,
        threshold,
    )
    core_links_df = with_roles_df.filter("role = 'core'").selectExpr(
        "node", "core_root", "core_copies - copies"
    )
    return map_groups(
        tiles_df.union(_fringe_tiles(with_roles_df)),
        ["group", "low", "high"],
        compare_tile,
        schema,
    ).union(core_links_df)


def _assign_member_roles(
    members_df: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Assign a ``role`` to each member of a large group, and add the group's block count for each role.

    The consensus contains the shingles found in a majority of the sets in a one-block sample of the group. If a set
    is missing ``m`` of the ``c`` consensus shingles and has ``e`` extra ones, two sets have an intersection of at least
    ``c - m1 - m2`` and a union of at most ``c + e1 + e2``. They meet the threshold if each satisfies
    ``m + threshold * e <= (1 - threshold) * c / 2``. Each difference from the consensus that two sets share offsets
    ``1 + threshold`` of their combined excess over that bound.
    """

    def compute_consensus(block: pa.Table) -> Columns:
        sets = shingle_sets(block["text"].combine_chunks(), words)
        hashes, counts = np.unique(np.concatenate(sets), return_counts=True)
        return {
            "group": block["group"][:1],
            "consensus": [hashes[2 * counts > len(block)].tobytes()],
        }

    def compare_to_consensus(batches: Batches) -> Iterator[Columns]:
        for rows, _ in iter_text_chunks(batches):
            excess, diffs = [], []
            for shingles, packed in zip(
                shingle_sets(rows["text"], words), rows["consensus"]
            ):
                consensus = np.frombuffer(packed.as_py() or b"", np.uint64)
                diff = np.setxor1d(shingles, consensus, assume_unique=True)
                num_extra = (len(diff) + len(shingles) - len(consensus)) / 2
                excess.append(
                    len(diff)
                    - num_extra
                    + threshold * num_extra
                    - (1 - threshold) * len(consensus) / 2
                )
                diffs.append(diff.view(np.int64) if excess[-1] > 0 else None)
            yield {
                **{name: rows[name] for name in member_schema.names},
                "excess": excess,
                "departures": diffs,
            }

    sample_df = members_df.filter("pmod(xxhash64(node), blocks) = 0")
    consensus_df = stage(
        map_groups(
            sample_df, ["group"], compute_consensus, "group bigint, consensus binary"
        )
    )
    with_consensus_df = skew_join(members_df, consensus_df, "group", row_id="node")
    member_schema = members_df.drop("blocks").schema.toNullable()
    diffs_df = stage(
        map_batches(
            with_consensus_df,
            compare_to_consensus,
            f"{member_schema.toDDL()}, excess double, departures array<bigint>",
        )
    )

    unique_counts_df = (
        diffs_df.selectExpr("group", "node", "explode(departures) AS shingle")
        .groupBy("group", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unique"))
    )
    is_outlier = f"{1 + threshold}D * (departed - coalesce(unique, 0)) < excess - {2 * _ROUNDING_TOLERANCE}"
    role_expr = f"CASE WHEN excess <= 0 THEN 'core' WHEN {is_outlier} THEN 'loner' ELSE 'fringe' END AS role"
    diff_counts_df = diffs_df.selectExpr(
        "group", "node", "copies", "share", "excess", "size(departures) AS departed"
    )
    roles_df = stage_narrow(
        diff_counts_df.join(unique_counts_df, "node", "left").selectExpr(
            "group", "node", "copies", "share", role_expr
        )
    )
    group_stats_df = roles_df.groupBy("group").agg(
        *[
            expr(f"ceil(sum(if(role = '{role}', share, 0))) AS {role}_blocks")
            for role in ("loner", "fringe", "core")
        ],
        expr("sum(copies) FILTER (WHERE role = 'core') AS core_copies"),
        expr("min(node) FILTER (WHERE role = 'core') AS core_root"),
    )
    with_roles_df = diffs_df.select(member_schema.names).join(
        roles_df.select("node", "role"), "node"
    )
    return skew_join(
        with_roles_df, stage_narrow(group_stats_df), "group", "inner", row_id="node"
    )


def _fringe_tiles(placed: DataFrame) -> DataFrame:
    """Assign each member to a block and replicate it to every tile that includes that block.

    Blocks are numbered by role: outliers (``loner``) first, then fringe, then core. Only outlier-core, fringe-core
    and fringe-fringe block pairs are generated.
    """

    def case_by_role(outlier: str, fringe: str, core: str) -> str:
        return f"CASE role WHEN 'loner' THEN {outlier} WHEN 'fringe' THEN {fringe} ELSE {core} END"

    core_start = "loner_blocks + fringe_blocks"
    total_blocks = "loner_blocks + fringe_blocks + core_blocks"
    role_blocks = case_by_role("loner_blocks", "fringe_blocks", "core_blocks")
    ranges_df = placed.selectExpr(
        "*",
        f"{case_by_role('0L', 'loner_blocks', core_start)} + pmod(xxhash64(node), {role_blocks}) AS block",
        f"{case_by_role(core_start, 'loner_blocks', '0L')} AS first_partner",
        f"{case_by_role(total_blocks, total_blocks, core_start)} - 1 AS last_partner",
    )
    partner_expr = "explode(sequence(first_partner, last_partner)) AS partner"
    tile_key = (
        "group",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    paired_df = ranges_df.filter("first_partner <= last_partner").selectExpr(
        "*", partner_expr
    )
    return paired_df.selectExpr(*tile_key, "block", "node", "copies", "text")
