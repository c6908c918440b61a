"""Document self-join and near-duplicate removal based on the Jaccard similarity of word shingles.

Documents are first deduplicated by shingle set. The Chosen Path algorithm then generates candidates among the distinct
sets, and these are verified exactly against the full texts. There are no false positives, and the probability of
missing a link is bounded by one minus the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    monotonically_increasing_id,
    struct,
)

from sectorwise.llm.chosen_path import Target, find_candidate_links
from sectorwise.llm.corpus import join_documents, text_hash, select_text_columns
from sectorwise.llm.exact_links import block_fraction, find_exact_links
from sectorwise.llm.shingles import SHINGLE_WORDS, compute_minhashes, shingle_sets
from sectorwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from sectorwise.operators.graphs import connected_components
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import ensure_parallelism, stage, stage_narrow

_SIGNATURE_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>, digest binary, size bigint, sketch binary"
_FIRST_DOC_SQL = "min(struct(doc.doc_id IS NULL, doc)).doc"


def similarity_classes(
    docs: DataFrame, target: Target = Target(), words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, n_links`` for each row of ``docs``.

    Two rows are linked if their similarity is at least the target threshold, and ``n_links`` counts a row's links.
    A class is a connected component of the link graph, identified by its smallest ``doc_id``.

    A text with fewer than ``words`` words is a single shingle, so it only links to texts with the same words. Null,
    empty and blank texts are treated as identical. Repeated rows count as duplicates. A null ``doc_id`` is preserved,
    and is used as the class id only if the class has no non-null id. Empty input returns no rows.
    """
    return _cluster_documents(docs, target, words).selectExpr(
        "doc.doc_id", "first.doc_id AS class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, target: Target = Target(), words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per :func:`similarity_classes` class, choosing the smallest id and retaining all columns."""
    duplicates = stage(
        _cluster_documents(docs, target, words)
        .filter("class_size > 1")
        .select("doc", "first")
    )
    singletons = join_documents(docs, duplicates.select("doc"), "left_anti")
    representatives = join_documents(
        docs, duplicates.filter("doc = first").select("doc"), "left_semi"
    )
    return singletons.union(representatives.dropDuplicates(["doc_id", "text"]))


def _compute_signatures(docs: DataFrame, words: int) -> DataFrame:
    def compute_partition_signatures(batches: Batches) -> Iterator[Columns]:
        for rows, _ in iter_text_chunks(batches):
            shingles = shingle_sets(rows["text"], words)
            yield {
                "doc": rows["doc"],
                "digest": list(map(xxhash.xxh3_128_digest, shingles)),
                "size": list(map(len, shingles)),
                "sketch": list(map(bytes, compute_minhashes(shingles))),
            }

    keyed_docs = ensure_parallelism(select_text_columns(docs)).select(
        struct("doc_id", text_hash()).alias("doc"), "text"
    )
    return map_batches(keyed_docs, compute_partition_signatures, _SIGNATURE_SCHEMA)


def _cluster_documents(docs: DataFrame, target: Target, words: int) -> DataFrame:
    """Return each row's ``doc`` key, class representative (``first``), ``class_size`` and ``n_links``."""
    signatures = stage(_compute_signatures(docs, words))
    signature_aggs = [first(name).alias(name) for name in ("size", "sketch")]
    distinct_signatures = signatures.groupBy("digest").agg(
        count("*").alias("copies"), expr(_FIRST_DOC_SQL).alias("doc"), *signature_aggs
    )
    nodes = stage(distinct_signatures.withColumn("node", monotonically_increasing_id()))

    candidate_components = connected_components(find_candidate_links(nodes, target))
    groups = candidate_components.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    ).distinct()
    node_metadata = nodes.select(
        "node", "doc", "copies", block_fraction(col("size")).alias("share")
    )
    candidate_nodes = stage_narrow(groups.join(node_metadata, "node"))
    members = join_documents(
        select_text_columns(docs), candidate_nodes, "inner"
    ).select("group", "node", "copies", "share", "text")
    links = stage(
        find_exact_links(
            stage(members.dropDuplicates(["node"])), words, target.threshold
        )
    )

    linked_nodes = stage_narrow(
        nodes.join(connected_components(links), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
        .selectExpr(
            "digest", "doc", "copies", "coalesce(root, node) AS root", "n_links"
        )
        .filter("n_links > 0")
    )
    classes = linked_nodes.groupBy("root").agg(
        expr(_FIRST_DOC_SQL).alias("first"), F.sum("copies").alias("class_size")
    )
    classes_by_digest = stage_narrow(
        skew_join(
            linked_nodes.drop("doc", "copies"),
            classes,
            "root",
            "inner",
            row_id="digest",
        )
    )
    return skew_join(
        signatures.select("doc", "digest"), classes_by_digest, "digest", row_id="doc"
    ).selectExpr(
        "doc",
        "nvl(first, doc) AS first",
        "nvl(class_size, 1) AS class_size",
        "nvl(n_links, 0) AS n_links",
    )
