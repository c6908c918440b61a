"""Candidate generation for the Chosen Path set similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

A *run* starts with all sets in one bucket. Each bucket samples ``1 / threshold`` MinHash tokens on average and is
partitioned by the value of each, so a pair at the threshold is expected to collide in one child bucket. Small buckets
are compared by brute force on their sketches, and large ones are split recursively. Runs are repeated until a pair at
the threshold is found with the target recall, given the split depth reached.

Splitting cannot break up a large cluster of near-duplicates, so the members of a large bucket are first compared with
a pivot member and linked to it if they are similar. If few unlinked members remain, only those are compared with the
rest, one sub-bucket at a time, and the bucket is resolved in linear time.

Tasks emit a spanning forest of their matches instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    lit,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from sectorwise.llm.chunks import (
    Chunk,
    mix,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
)
from sectorwise.llm.shingles import SKETCH_TOKENS, label_connected_components
from sectorwise.llm.tasks import Batches, Columns, map_batches
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import stage, stage_narrow

BUCKET_LIMIT = 2048
# Number of splits before bucket sizes are first counted. This is enough to separate sets that share only boilerplate.
FIRST_SPLITS = 3

_PAIR_BATCH_SIZE = 1 << 12
_PAIRS_PER_FOREST = 1 << 21


@dataclass(frozen=True)
class Target:
    """The target ``recall`` for pairs with a similarity of ``threshold``. More similar pairs have higher recall.

    The false negative budget is divided equally between sketch comparison and bucket splitting.
    """

    threshold: float = 0.8
    recall: float = 0.9999

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.agreeing_tokens() > 0
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and sketches must be able to meet them"
            )

    def _agreement_chances(self) -> np.ndarray:
        p, n = self.threshold, SKETCH_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def agreeing_tokens(self) -> int:
        """Return the minimum number of matching tokens for two sketches to be a candidate pair."""
        return int(
            np.cumsum(self._agreement_chances()).searchsorted(
                (1 - self.recall) / 2, "right"
            )
        )

    def runs(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall with ``depth`` splits."""
        min_matches, (num_samples, extra_prob) = self.agreeing_tokens(), divmod(
            1 / self.threshold, 1
        )
        match_rate, collision_prob = (
            np.arange(min_matches, SKETCH_TOKENS + 1) / SKETCH_TOKENS,
            1.0,
        )
        for _ in range(depth):
            collision_prob = 1 - (1 - match_rate * collision_prob) ** num_samples * (
                1 - extra_prob * match_rate * collision_prob
            )
        match_pmf = self._agreement_chances()[min_matches:]
        return next(
            runs
            for runs in count(1)
            if match_pmf @ (1 - collision_prob) ** runs <= (1 - self.recall) / 2
        )

    def children(
        self, paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split buckets once, mapping members' paths and row indices into ``tokens`` to those of the next depth."""
        num_samples, extra_prob = divmod(1 / self.threshold, 1)
        path_hashes = mix(paths.view(np.uint64))
        fanouts = int(num_samples) + (path_hashes / 2.0**64 < extra_prob)
        branch_hashes = mix(
            np.repeat(path_hashes, fanouts)
            + concat_ranges(np.ones_like(fanouts), fanouts).view(np.uint64)
        )
        rows = np.repeat(rows, fanouts)
        return (
            mix(branch_hashes ^ tokens[rows, branch_hashes % SKETCH_TOKENS]).view(
                np.int64
            ),
            rows,
        )


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    return Chunk.of(sketches).data.view(np.uint16).reshape(-1, SKETCH_TOKENS)


def _count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left == right).view(np.uint64)).sum(axis=1)


def find_candidate_links(sets: DataFrame, target: Target) -> DataFrame:
    """Return ``node, other`` edges connecting similar sketches in a materialized ``node, sketch`` table."""
    link_dfs = []
    completed_runs = 0
    depth = FIRST_SPLITS
    while completed_runs < (required_runs := target.runs(depth)):
        links, depth_reached = _search_buckets(
            sets.select("node", "sketch"), range(completed_runs, required_runs), target
        )
        link_dfs.append(links)
        completed_runs = required_runs
        depth = max(depth, depth_reached)
    return reduce(DataFrame.union, link_dfs)


def _split_buckets(members: DataFrame, times: int, target: Target) -> DataFrame:
    """Apply ``times`` rounds of bucket splitting to ``node, sketch, paths`` rows, returning ``path, node`` rows."""

    def split_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            paths = batch["paths"].flatten().to_numpy()
            rows = batch["paths"].value_parent_indices().to_numpy()
            for _ in range(times):
                paths, rows = target.children(
                    paths, rows, _decode_sketches(batch["sketch"])
                )
            yield {"path": paths, "node": batch["node"].take(rows)}

    return map_batches(
        members.select("node", "sketch", "paths"),
        split_batches,
        "path bigint, node bigint",
    )


def _drop_singleton_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop singleton buckets, then attach each remaining member's sketch and its bucket's ``parts`` and ``pivot``.

    Most members are singletons, so sketches are joined last and only ``path`` and ``node`` are shuffled for those rows.
    """
    members = stage(members)
    pivot = min_by("node", xxhash64("path", "node")).alias("pivot")
    buckets = (
        members.groupBy("path")
        .agg(F.count("*").alias("size"), pivot)
        .filter("size > 1")
    )
    bucket_metadata = buckets.select(
        "path", "pivot", ceil(col("size") / BUCKET_LIMIT).alias("parts")
    )
    return stage(
        skew_join(members, bucket_metadata, "path", "inner", row_id="node").join(
            sets, "node"
        )
    )


def _search_buckets(
    sets: DataFrame, run_ids: range, target: Target
) -> tuple[DataFrame, int]:
    """Split the buckets of the given runs until all are resolved; return their links and the depth reached."""
    min_matches = target.agreeing_tokens()
    leaves = []
    links = []

    @arrow_udf("boolean")
    def matches_pivot(sketch: pa.Array, pivot: pa.Array) -> pa.Array:
        return pa.array(
            _count_matching_tokens(_decode_sketches(sketch), _decode_sketches(pivot))
            >= min_matches
        )

    members = _split_buckets(
        sets.withColumn("paths", lit(list(run_ids)).cast("array<bigint>")),
        FIRST_SPLITS,
        target,
    )
    for depth in count(FIRST_SPLITS):
        members = _drop_singleton_buckets(members, sets)
        small_buckets = members.filter("parts = 1")
        large_buckets = members.filter("parts > 1")
        leaves.append(
            small_buckets.selectExpr(
                "path", "0L AS part", "false AS is_linked", "node", "sketch"
            )
        )
        if large_buckets.isEmpty():
            break

        pivots = stage_narrow(
            large_buckets.filter("node = pivot").selectExpr(
                "path", "sketch AS pivot_sketch"
            )
        )
        with_pivots = skew_join(large_buckets, pivots, "path", "inner", row_id="node")
        flagged_df = stage(
            with_pivots.withColumn(
                "is_linked", matches_pivot("sketch", "pivot_sketch")
            ).drop("pivot_sketch")
        )
        links.append(flagged_df.filter("is_linked").select("node", "pivot"))
        paths_to_split = stage_narrow(
            flagged_df.filter("NOT is_linked")
            .groupBy("path")
            .count()
            .filter(f"count > {BUCKET_LIMIT}")
        )
        salt_sql = "explode(if(is_linked, array(pmod(xxhash64(node), parts)), sequence(0L, parts - 1))) AS part"
        resolved_df = skew_join(
            flagged_df, paths_to_split, "path", "left_anti", row_id="node"
        )
        leaves.append(
            resolved_df.selectExpr("path", salt_sql, "is_linked", "node", "sketch")
        )
        if paths_to_split.isEmpty():
            break
        unresolved_df = skew_join(
            flagged_df, paths_to_split, "path", "left_semi", row_id="node"
        )
        members = _split_buckets(
            unresolved_df.withColumn("paths", array("path")), 1, target
        )

    return (
        reduce(
            DataFrame.union,
            links,
            _brute_force_links(reduce(DataFrame.union, leaves), min_matches),
        ),
        depth,
    )


def _brute_force_links(leaves: DataFrame, min_matches: int) -> DataFrame:
    """Compare sketches pairwise within each sub-bucket, skipping pairs already connected through the pivot."""

    def build_spanning_forest(buckets: pa.ListArray) -> Columns:
        sizes = buckets.value_lengths().to_numpy()
        is_linked, nodes, sketches = buckets.flatten().flatten()
        tokens, nodes, indices = (
            _decode_sketches(sketches),
            nodes.to_numpy(),
            np.arange(len(nodes)),
        )
        pair_counts = (
            np.repeat(sizes_to_offsets(sizes)[1:], sizes) - indices - 1
        ) * ~is_linked.to_numpy(zero_copy_only=False)
        matches = []
        for rows in batch_slices(pair_counts, _PAIR_BATCH_SIZE):
            pairs = np.stack(
                [
                    np.repeat(indices[rows], pair_counts[rows]),
                    concat_ranges(indices[rows] + 1, pair_counts[rows]),
                ]
            )
            matches.append(
                pairs[
                    :,
                    _count_matching_tokens(*tokens.take(pairs, axis=0)) >= min_matches,
                ]
            )
        roots = label_connected_components(nodes, *np.concatenate(matches, axis=1))
        return {"node": nodes[roots != nodes], "other": roots[roots != nodes]}

    def compare_sketches(batches: Batches) -> Iterator[Columns]:
        for buckets in (batch["members"] for batch in batches):
            pair_counts = buckets.value_lengths().to_numpy() ** 2 // 2
            yield from (
                build_spanning_forest(buckets[rows])
                for rows in batch_slices(pair_counts, _PAIRS_PER_FOREST)
            )

    unlinked_first = sort_array(collect_list(struct("is_linked", "node", "sketch")))
    buckets = (
        leaves.groupBy("path", "part")
        .agg(unlinked_first.alias("members"))
        .filter("size(members) > 1")
    )
    return map_batches(
        buckets.select("members"), compare_sketches, "node bigint, other bigint"
    )
