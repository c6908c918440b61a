"""Merkle manifest of a corpus: a single root hash for all rows, and an inclusion proof for each row.

The rows of each language form a tree, and the roots of those trees (*subroots*) form a top-level tree. Nodes are
hex-encoded SHA-256 digests. A parent is the hash of its ``fanout`` concatenated children; the last may have fewer.

Leaves are grouped into aligned *partitions*, each a whole subtree. The upper levels are computed by a butterfly
exchange: in each round, partitions whose indices differ in a single digit exchange their current nodes. Each one
computes the shared parent itself and records the other nodes as siblings. Every partition therefore ends up with the
root and the upper part of its proofs, with no top-down pass. The exchange involves only one row per partition, and the
per-row proofs, which are kilobytes long, are never shuffled or stored.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)

from sectorwise.operators.ordering import add_global_row_number
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import ensure_parallelism, stage
from sectorwise.sources import files

HASHED_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SUMMARY_FILE = "manifest.json"

# One step per level, from leaf to root: the concatenated hashes of the node's left and right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Shape:
    """Tree layout with ``fanout ** local_levels`` leaves per partition. Only the fanout affects roots and proofs."""

    fanout: int = 8
    local_levels: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError(
                "a tree needs a fanout of two or more, and a partition at least one level"
            )

    @property
    def partition_size(self) -> int:
        return self.fanout**self.local_levels

    def height_sql(self, node_count_sql: str) -> str:
        """Build SQL for the number of tree levels above the given number of nodes."""
        powers = [
            f"{self.fanout**level}L"
            for level in range(63)
            if self.fanout**level < 2**63
        ]
        return f"size(filter(array({', '.join(powers)}), power -> power < {node_count_sql}))"


def leaf_hash(**overrides: Column) -> Column:
    """Hash a row, encoding each value as ``<byte length>:<value>`` and each null as a dash."""
    values = [overrides.get(name, col(name)).cast("string") for name in HASHED_COLUMNS]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Compute the root hash from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def concat_sibling_hashes(proof: Column | str = "proof") -> Column:
    """Concatenate a proof's sibling hashes into one string, level by level and left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["before"], step["after"])), ""
    )


def verify_proofs(proofs: DataFrame, leaf: Column | str) -> DataFrame:
    """Add ``folded_root``, the root recomputed from ``leaf``, and a ``verified`` flag. A null leaf fails."""
    with_root = proofs.withColumn("folded_root", compute_root_from_proof(leaf))
    return with_root.withColumn("verified", expr("folded_root <=> root"))


def _proof_step_sql(siblings_sql: str, index_sql: str, fanout: int) -> str:
    """Build SQL for the proof step of the node at zero-based ``index_sql`` in the array ``siblings_sql``."""
    before = f"slice({siblings_sql}, 1, {index_sql})"
    after = f"slice({siblings_sql}, {index_sql} + 2, {fanout})"
    return (
        f"struct(array_join({before}, '') AS before, array_join({after}, '') AS after)"
    )


def _build_subtrees(leaves: DataFrame, shape: Shape) -> DataFrame:
    """Return one row per partition, with its sorted ``leaves`` and each level's nodes in ``level_0``, and so on."""
    sorted_leaves = sort_array(
        collect_list(struct("position", *leaves.drop("tree", "position").columns))
    )
    partition = expr(f"position DIV {shape.partition_size} AS partition")
    subtrees = (
        leaves.groupBy("tree", partition)
        .agg(sorted_leaves.alias("leaves"))
        .selectExpr("*", "leaves.leaf AS level_0")
    )
    for level in range(shape.local_levels):
        parent_hash_sql = f"first -> sha2(array_join(slice(level_{level}, first, {shape.fanout}), ''), 256)"
        parents = expr(
            f"transform(sequence(1, size(level_{level}), {shape.fanout}), {parent_hash_sql})"
        )
        subtrees = subtrees.withColumn(f"level_{level + 1}", parents)
    return subtrees


def _butterfly_exchange(peers: DataFrame, shape: Shape, num_rounds: int) -> DataFrame:
    """Advance each peer's ``node`` and ``proof`` to the root of its ``network``, which has ``width`` ranks.

    Peers may share a rank (``seat``), in which case only one has ``sends`` set. Ranks are padded to the next power of
    the fanout with virtual peers, which start without a node and relay what they receive, so every peer has a partner.
    """
    peers = peers.withColumn("height", expr(shape.height_sql("width")))
    padding_ranks_sql = (
        f"explode(sequence(seat + width, seat + width * {shape.fanout}, width)) AS seat"
    )
    virtual_peers = peers.filter("sends").selectExpr(
        "network", "height", "sends", padding_ranks_sql
    )
    peers = peers.unionByName(
        virtual_peers.filter(f"{shape.height_sql('seat + 1')} = height"),
        allowMissingColumns=True,
    )
    for round_idx in range(num_rounds):
        digit_sql = f"int(seat DIV {shape.fanout**round_idx} % {shape.fanout})"
        is_active_sql = f"height > {round_idx}"
        first_rank_sql = f"seat - {digit_sql} * {shape.fanout**round_idx}L"
        peers = peers.withColumn(
            "partners", expr(f"struct(network, {first_rank_sql} AS first_seat)")
        )
        senders = peers.filter(f"sends AND {is_active_sql} AND node IS NOT NULL")
        siblings = senders.groupBy("partners").agg(
            expr("sort_array(collect_list(struct(seat, node))).node AS run")
        )
        parent_columns = {
            "node": expr("nvl2(run, sha2(array_join(run, ''), 256), node)"),
            "proof": expr(
                f"nvl2(run, array_append(proof, {_proof_step_sql('run', digit_sql, shape.fanout)}), proof)"
            ),
        }
        with_siblings = skew_join(peers, siblings, "partners", row_id="partition")
        peers = stage(with_siblings.withColumns(parent_columns).drop("partners", "run"))
    return peers.filter("partition IS NOT NULL").drop(
        "network", "seat", "width", "sends", "height"
    )


@dataclass(frozen=True)
class Manifest:
    """``leaves`` holds each row's ``tree`` and ``position``; ``partitions`` holds the roots and upper-level proofs."""

    leaves: DataFrame
    partitions: DataFrame
    shape: Shape

    @classmethod
    def build(
        cls, docs: DataFrame, shape: Shape = Shape(), **passthrough: Column
    ) -> Manifest:
        """Build a manifest from each row's ``HASHED_COLUMNS``. ``passthrough`` columns are kept but not hashed.

        Leaves are sorted by ``doc_id``, nulls first, with ties broken by hash; duplicate rows each get a leaf.
        Languages are sorted by their UTF-8 bytes, and null is a language of its own that sorts first. A single leaf is
        its own subroot, and a single subroot is the root. Null and empty text hash differently, and texts are hashed
        in full, in place. Empty input produces an empty manifest with no root.
        """
        language = expr("ifnull(concat('+', lang), '') AS language")
        extra_columns = [value.alias(name) for name, value in passthrough.items()]
        hashed = stage(
            ensure_parallelism(docs).select(
                language, "doc_id", leaf_hash().alias("leaf"), *extra_columns
            )
        )
        numbered, _ = add_global_row_number(
            hashed, ["language", "doc_id", "leaf"], "position"
        )
        sizes = numbered.groupBy("language").agg(
            F.min("position").alias("tree_start"), count("*").alias("tree_size")
        )
        trees, tree_count = add_global_row_number(sizes, ["language"], "tree")
        trees = stage(trees)
        with_tree = skew_join(numbered, trees, "language", "inner", row_id="position")
        leaves = with_tree.withColumn("position", expr("position - tree_start")).drop(
            "language", "tree_start"
        )

        width_sql = f"(tree_size - 1) DIV {shape.partition_size} + 1"
        heights = trees.selectExpr(
            f"max({shape.height_sql(width_sql)})", shape.height_sql(str(tree_count))
        ).first()
        first_nodes_sql = ", ".join(
            f"level_{level}[0]" for level in range(shape.local_levels + 1)
        )
        local_roots = (
            _build_subtrees(
                leaves.select("tree", "position", "leaf", "tree_size"), shape
            )
            .withColumn("tree_size", expr("leaves[0].tree_size"))
            .withColumn(
                "local_levels",
                expr(f"least({shape.height_sql('tree_size')}, {shape.local_levels})"),
            )
            .selectExpr(
                "tree",
                "partition",
                "local_levels",
                f"array({first_nodes_sql})[local_levels] AS node",
                f"CAST(array() AS {PROOF_SCHEMA}) AS proof",
                "tree AS network",
                "partition AS seat",
                f"{width_sql} AS width",
                "true AS sends",
            )
        )
        subroots = _butterfly_exchange(
            stage(local_roots), shape, heights[0] or 0
        ).selectExpr(
            "*",
            "node AS subroot",
            "0 AS network",
            "tree AS seat",
            f"{tree_count}L AS width",
            "partition = 0 AS sends",
        )
        partitions = _butterfly_exchange(subroots, shape, heights[1]).withColumnRenamed(
            "node", "root"
        )
        return cls(leaves.drop("tree_size"), partitions, shape)

    @property
    def root(self) -> str | None:
        return next((root for (root,) in self.partitions.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return one row per leaf: ``doc_id, leaf``, any passthrough columns, ``proof``, ``subroot`` and ``root``."""
        fanout, steps = self.shape.fanout, []
        for level in range(self.shape.local_levels):
            siblings_sql = f"slice(level_{level}, int(place DIV {fanout ** (level + 1)}) * {fanout} + 1, {fanout})"
            steps.append(
                _proof_step_sql(
                    siblings_sql, f"int(place DIV {fanout**level} % {fanout})", fanout
                )
            )
        local_proofs_sql = f"transform(leaves, (entry, place) -> struct(entry, slice(array({', '.join(steps)}), 1, local_levels)))"
        return (
            _build_subtrees(self.leaves, self.shape)
            .join(self.partitions, ["tree", "partition"])
            .selectExpr(
                f"inline({local_proofs_sql}) AS (entry, local)",
                "proof",
                "subroot",
                "root",
            )
            .selectExpr("entry.*", "concat(local, proof) AS proof", "subroot", "root")
            .drop("position")
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Check each manifest row against a copy of the corpus using :func:`verify_proofs`.

        Rows missing from the copy get a null ``folded_root``. If several rows share the ID, the unchanged one is used,
        falling back to the one with the smallest hash.
        """
        doc_hashes = stage(
            ensure_parallelism(docs).select("doc_id", leaf_hash().alias("presented"))
        )
        distinct_hashes = doc_hashes.selectExpr(
            "presented AS leaf", "true AS is_unchanged"
        ).distinct()
        min_hash_by_id = doc_hashes.groupBy("doc_id").agg(
            F.min("presented").alias("presented")
        )
        flagged_leaves = stage(
            skew_join(self.leaves, distinct_hashes, "leaf", row_id="position")
        )
        leaves = skew_join(
            flagged_leaves, min_hash_by_id, "doc_id", row_id="position"
        ).selectExpr(
            "tree",
            "position",
            "doc_id",
            "leaf",
            "if(is_unchanged, leaf, presented) AS presented",
        )
        return verify_proofs(replace(self, leaves=leaves).proofs(), "presented").drop(
            "proof"
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of rows added or changed since the manifest was built."""
        doc_hashes = (
            ensure_parallelism(docs)
            .select("doc_id", leaf_hash().alias("leaf"))
            .distinct()
        )
        return doc_hashes.join(
            self.leaves.select("leaf").distinct(), "leaf", "left_anti"
        ).select("doc_id", "leaf")

    def save(self, folder: str) -> None:
        """Write both tables to a new folder, then a summary containing the root hash, which is the value to publish."""
        self.leaves.write.parquet(files.join_path(folder, "leaves"))
        self.partitions.write.parquet(files.join_path(folder, "partitions"))
        summary = {
            "root": self.root,
            "columns": HASHED_COLUMNS,
            "shape": asdict(self.shape),
        }
        files.write_json(
            self.leaves.sparkSession, files.join_path(folder, SUMMARY_FILE), summary
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        summary = files.read_json(spark, files.join_path(folder, SUMMARY_FILE))
        if not summary:
            raise FileNotFoundError(f"no completely saved manifest in {folder}")
        leaves, partitions = (
            spark.read.parquet(files.join_path(folder, table))
            for table in ("leaves", "partitions")
        )
        published_root = lit(summary["root"]).cast("string")
        return cls(
            leaves,
            partitions.withColumn("root", published_root),
            Shape(**summary["shape"]),
        )
