"""Reassemble records that were split across multiple lines.

A line belongs to the last record start at or before it in its file. A single file can make up most of a delivery, so
a window partitioned by file would be skewed. Lines are instead grouped into chunks of consecutive ids, and a
partitioned prefix scan over the one-row chunk summaries identifies the record still open at the start of each chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, when

from sectorwise.functions import fields
from sectorwise.operators.ordering import chunk_sql, with_preceding_aggregates
from sectorwise.runtime import stage

FILE_KEY = ["kind", "file_name"]
CHUNK_KEY = [*FILE_KEY, "chunk"]

# Each record is held as a single value in one task. This much text without a record start implies a wrong file format.
MAX_RECORD_BYTES = 256 * 2**20

_TRACED_BYTES = 2**20


def decode_fragments(lines: DataFrame) -> DataFrame:
    """Decode each raw line into a record fragment, stored in the ``piece`` column.

    Most record starts are detectable in the raw bytes, so a pass that needs only ``is_start`` skips most decoding.
    """
    text = fields.decode_line("line")
    is_raw_start = expr(r"CAST(substr(line, 1, 24) AS string) RLIKE r'^[0-9]++\t'")
    return lines.withColumn(
        "is_start", is_raw_start | fields.is_record_start(text)
    ).select(
        *FILE_KEY,
        expr(chunk_sql("line_id")).alias("chunk"),
        "line_id",
        "is_start",
        when(col("is_start"), text)
        .otherwise(fields.format_continuation(text))
        .alias("piece"),
        fields.has_invalid_bytes("line").alias("is_invalid"),
        (octet_length("line") + 1).alias("bytes"),
    )


def summarize_chunks(pieces: DataFrame) -> DataFrame:
    """Return one row per chunk with its first line, first and last record start, start count and size in bytes."""
    return pieces.groupBy(*CHUNK_KEY).agg(
        expr("min(line_id) AS first_line"),
        expr("min(line_id) FILTER (WHERE is_start) AS first_start"),
        expr("max(line_id) FILTER (WHERE is_start) AS last_start"),
        expr("count_if(is_start) AS starts"),
        expr("sum(bytes) AS bytes"),
    )


def link_chunks(summaries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """For each chunk, find the chunk where the record continuing into it starts, and count the preceding records.

    ``open_chunk`` is null if no record has started yet. Text before a file's first record start counts as a record.
    Raises ``ValueError`` if a record would exceed ``MAX_RECORD_BYTES``, before any task has to hold it in memory.
    """
    summaries = stage(summaries)
    prefix_aggregates = with_preceding_aggregates(
        summaries,
        FILE_KEY,
        "chunk",
        open_start=(F.max, "last_start"),
        starts_before=(F.sum, "starts"),
        file_line=(F.min, "first_line"),
        file_start=(F.min, "first_start"),
    )
    orphan_count_sql = (
        "if(least(file_line, first_line) = least(file_start, first_start), 0, 1)"
    )
    links = prefix_aggregates.selectExpr(
        *CHUNK_KEY,
        *passthrough_cols,
        "first_start",
        f"{chunk_sql('open_start')} AS open_chunk",
        f"coalesce(starts_before, 0) + {orphan_count_sql} AS records_before",
        "bytes",
    )
    if not summaries.filter("first_start IS NULL").isEmpty():
        continuation_sizes = (
            links.filter("first_start IS NULL")
            .groupBy(*FILE_KEY, "open_chunk")
            .agg(F.sum("bytes").alias("bytes"))
        )
        for file_name, size in (
            continuation_sizes.filter(col("bytes") > MAX_RECORD_BYTES)
            .select("file_name", "bytes")
            .take(1)
        ):
            raise ValueError(
                f"{file_name} has {size} bytes without a record start; is it tab-separated UTF-8?"
            )
    return links.drop("bytes")


def place_pieces(pieces: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``home``: the chunk in which the fragment's record starts, or null for text before the first record start."""
    return pieces.join(links, CHUNK_KEY).withColumn(
        "home", expr("if(line_id >= first_start, chunk, open_chunk)")
    )


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate each record's fragments. The window and the aggregation share one shuffle, by ``home`` chunk."""
    running_start_count_sql = (
        "count_if(is_start) OVER (PARTITION BY kind, file_name, home ORDER BY line_id)"
    )
    return (
        fragments.withColumn("no_in_home", expr(running_start_count_sql))
        .groupBy(*FILE_KEY, "home", "no_in_home")
        .agg(
            expr("min(line_id) AS record_id"),
            expr("if(home IS NULL, 1, min(records_before) + no_in_home) AS record_no"),
            expr(
                "array_join(sort_array(collect_list(struct(line_id, piece))).piece, '') AS record_text"
            ),
            expr("count(*) AS line_count"),
            expr("count_if(is_invalid) AS invalid_lines"),
        )
        .selectExpr(
            "kind",
            "record_id",
            "file_name",
            "record_no",
            "record_text",
            "line_count",
            "home IS NULL AS is_orphan",
            "invalid_lines",
        )
    )


def repair_records(lines: DataFrame) -> DataFrame:
    """Reassemble raw lines into one row per record.

    A line that begins with digits and a tab starts a record. Any other line is stripped and appended to the
    current record after one space. Lines before a file's first record start form its orphan record. ``record_id`` is
    the id of a record's first line, and ``record_no`` is its 1-based position within the file.
    """
    fragments = decode_fragments(lines)
    return merge_fragments(
        place_pieces(fragments, link_chunks(summarize_chunks(fragments)))
    )


def map_lines_to_records(lines: DataFrame) -> DataFrame:
    """Number the lines of a delivery folder and map each to the ``record_no`` assigned by :func:`repair_records`.

    Both numbers are running counts, combining a window within each 1 MiB file chunk with a prefix sum of chunk totals.
    """
    text = fields.decode_line("line")
    opens_record = ((col("offset") == 0) | fields.is_record_start(text)).alias(
        "opens_record"
    )
    chunk = expr(f"offset DIV {_TRACED_BYTES} AS chunk")
    flagged_lines = lines.select(
        *FILE_KEY, chunk, "offset", text.alias("line_text"), "line_end", opens_record
    )
    totals = stage(
        flagged_lines.groupBy(*CHUNK_KEY).agg(
            expr("count(*) AS lines"), expr("count_if(opens_record) AS records")
        )
    )
    prefix_sums = with_preceding_aggregates(
        totals,
        FILE_KEY,
        "chunk",
        lines_before=(F.sum, "lines"),
        records_before=(F.sum, "records"),
    )
    window_sql = f"OVER (PARTITION BY {', '.join(CHUNK_KEY)} ORDER BY offset)"
    return flagged_lines.join(prefix_sums, CHUNK_KEY).selectExpr(
        *FILE_KEY,
        f"coalesce(lines_before, 0) + count(*) {window_sql} AS line_no",
        "line_text",
        "line_end",
        f"coalesce(records_before, 0) + count_if(opens_record) {window_sql} AS record_no",
    )
