"""Streaming record repair for raw lines that may arrive out of order.

A late line can extend a record, split it, or supply the start line for a file's orphan text. All lines are therefore
stored, and each micro-batch uses the batch repair operators to rebuild the records around the chunks it updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from sectorwise.operators import repair
from sectorwise.operators.repair import CHUNK_KEY, FILE_KEY
from sectorwise.runtime import stage
from sectorwise.sources import files
from sectorwise.sources.extracts import ORGANIZATIONS, Extract
from sectorwise.streaming.base import TableStream

# Number of hash buckets (by file and chunk) for each batch's stored lines. Must not change for an existing stream.
BUCKETS = 16


class RecordStream(TableStream):
    """Maintains the ``records`` table from each batch's decoded ``lines`` and the ``chunks`` summary table.

    Records are keyed by file and ``start_id``. A start line always remains a start line, so its record is updated but
    never deleted. A file's orphan record has a null ``start_id`` and is tombstoned when a late start absorbs its lines.
    """

    def __init__(
        self, spark: SparkSession, output: str, extract: Extract = ORGANIZATIONS
    ):
        super().__init__(spark, output)
        self.extract = extract
        self._lines = files.join_path(output, "lines")
        self._chunks = self.table("chunks", *CHUNK_KEY)
        self._records = self.table("records", "file_name", "start_id")

    def changes(self, source_df: DataFrame) -> DataFrame:
        return repair.decode_fragments(
            source_df.withColumn("kind", lit(self.extract.kind))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_path = files.join_path(self._lines, f"batch={batch_id}")
        bucketed_df = batch_df.withColumn("bucket", _bucket()).hint(
            "rebalance", "bucket"
        )
        writer = bucketed_df.sortWithinPartitions("bucket", *CHUNK_KEY).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(batch_path, "overwrite", "bucket")
        self._note_chunks(
            self.spark.read.schema(batch_df.schema).parquet(batch_path), batch_id
        )
        links_df = stage(_find_stale_links(self._chunks.read(), batch_id))

        # Prune partitions: read only the (batch, bucket) partitions that contain lines from stale chunks.
        by_partition = links_df.select(
            *CHUNK_KEY, explode("batches").alias("batch")
        ).groupBy("batch", _bucket())
        partitions = by_partition.agg(
            F.min("chunk").alias("lowest"), F.max("chunk").alias("highest")
        ).collect()
        paths = [
            files.join_path(self._lines, f"batch={batch}", f"bucket={bucket}")
            for batch, bucket, *_ in partitions
        ]
        fragments_df = self.spark.read.schema(batch_df.schema).parquet(*paths)
        chunk_bounds = [
            bound
            for partition in partitions
            for bound in (partition.lowest, partition.highest)
        ] or [0]
        in_range_df = fragments_df.filter(
            col("chunk").between(min(chunk_bounds), max(chunk_bounds))
        )

        stale_df = repair.place_pieces(in_range_df, links_df).filter(
            "if(home <=> chunk, own_is_stale, open_is_stale)"
        )
        rebuilt_df = repair.merge_fragments(stale_df).withColumn(
            "start_id", expr("if(is_orphan, NULL, record_id)")
        )
        tombstones_df = links_df.filter("open_is_stale AND records_before = 0").select(
            "file_name"
        )
        updates_df = rebuilt_df.select(
            "file_name",
            "start_id",
            "record_id",
            "record_text",
            "line_count",
            "is_orphan",
        )
        self._records.upsert(
            updates_df.unionByName(tombstones_df, allowMissingColumns=True), batch_id
        )

    def result(self) -> DataFrame:
        records_df = self._records.read().filter("record_id IS NOT NULL")
        return records_df.select(
            "record_id", "file_name", "record_text", "line_count", "is_orphan"
        )

    def _note_chunks(self, fragments_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's lines into the chunk summaries, tracking which batches contributed to each chunk."""
        summaries_df = repair.summarize_chunks(fragments_df).withColumn(
            "batches", expr(f"array({batch_id}L)")
        )
        if self._chunks.versions():
            summaries_df = summaries_df.unionByName(
                self._chunks.read().join(summaries_df, CHUNK_KEY, "left_semi")
            )
        merged_df = summaries_df.groupBy(*CHUNK_KEY).agg(
            *[F.min(column).alias(column) for column in ("first_line", "first_start")],
            F.max("last_start").alias("last_start"),
            *[F.sum(column).alias(column) for column in ("starts", "bytes")],
            flatten(collect_list("batches")).alias("batches"),
        )
        self._chunks.upsert(merged_df, batch_id)


def _bucket() -> Column:
    return pmod(xxhash64(*CHUNK_KEY), BUCKETS)


def _find_stale_links(chunks_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the links for chunks containing lines of any record that this batch may have changed.

    Records are rebuilt per home chunk (the chunk they start in). A home chunk is stale if the batch updated it or
    any chunk its last record extends into. ``own_is_stale`` flags the records that start in a chunk, and
    ``open_is_stale`` flags the record that continues into it.
    """
    links_df = repair.link_chunks(chunks_df, "batches")
    is_stale_sql = f"bool_or(array_contains(batches, {batch_id})) OVER (PARTITION BY {', '.join(FILE_KEY)}, part_of)"
    return (
        links_df.withColumn("part_of", expr("explode(array(chunk, open_chunk))"))
        .withColumn("is_stale", expr(is_stale_sql))
        .filter("is_stale")
        .groupBy(*links_df.columns)
        .agg(
            expr("bool_or(part_of <=> chunk) AS own_is_stale"),
            expr("bool_or(part_of <=> open_chunk) AS open_is_stale"),
        )
    )
