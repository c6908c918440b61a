"""Read and write web pages as WARC archives. Each archive is streamed by a single task, one record at a time."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)

from sectorwise.llm.chunks import iter_chunks
from sectorwise.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    create_file,
    map_batches,
    open_file,
)
from sectorwise.llm.warc_format import (
    Record,
    make_member,
    parse_digest,
    read_records,
    format_sha1_digest,
)
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import ensure_parallelism, stage, get_task_count
from sectorwise.sources import files

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
MANIFEST = "manifest"
RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, refers_to_record string, "
    "target_uri string, date string, page_id bigint, payload binary, payload_bytes bigint, payload_digest string, "
    "error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 1 << 22
_BATCH_RECORDS = 4096


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row to a new folder and return the ``archive`` paths.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
    highest ``page_id`` is written as a response and its duplicates as revisits of it. All other records are responses.

    Null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. A null ``page_id``
    ranks lowest. Duplicate rows each get a record, and rows tied for the highest id are all responses. Empty input
    produces no archives.
    """
    spark = pages.sparkSession
    uri = files.to_qualified_uri(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    rows = ensure_parallelism(
        pages.select(col("page_id").cast("bigint").alias("page_id"), "url", payload)
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice, _ in iter_chunks(batch["payload"])
        )
        members = (
            _make_page_member(date, **row)
            for sub_batch in sub_batches
            for row in sub_batch.to_pylist()
        )
        for first_member in members:
            name, archive = create_file(uri, ".warc.gz")
            with archive:
                size = archive.write(_make_warcinfo_member(date, name))
                for member in chain([first_member], members):
                    size += archive.write(member)
                    if size >= archive_bytes:
                        break
            yield {"file": [name], "bytes": [size]}

    manifest = map_batches(
        _with_revisit_targets(rows, min_revisit_bytes),
        write_partition,
        "file string, bytes bigint",
    )
    manifest.write.parquet(files.join_path(folder, MANIFEST))
    return written_archives(spark, folder)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the id of the page that a row revisits, or null. Groups by digest, never by full payload."""
    is_large = octet_length("payload") >= min_revisit_bytes
    digests = stage(
        pages.filter(is_large).select("page_id", sha2("payload", 256).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    revisits = stage(
        skew_join(
            digests,
            stage(originals.filter("copies > 1")),
            "digest",
            "inner",
            row_id="page_id",
        )
        .filter("NOT page_id <=> original")
        .selectExpr("page_id AS revisit", "digest", "original")
        .distinct()
    )
    is_revisit = expr("page_id <=> revisit AND sha2(payload, 256) = digest")
    return pages.join(revisits, is_revisit, "left").drop("revisit", "digest")


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _make_warcinfo_member(date: str, filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return make_member(
        headers, b"software: sectorwise\r\nformat: WARC File Format 1.1\r\n"
    )


def _make_page_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = format_sha1_digest(payload)
    is_revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return make_member(
        headers, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def written_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``archive`` paths written by :func:`write_archives`, excluding files from failed task attempts."""
    manifest = spark.read.schema("file string").parquet(
        files.join_path(folder, MANIFEST)
    )
    return manifest.select(
        concat(lit(files.to_qualified_uri(spark, folder) + "/"), "file").alias(
            "archive"
        )
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``*.warc.gz`` files in a folder, such as a crawl, as ``archive`` paths."""
    warc_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return warc_files.select(col("_metadata.file_path").alias("archive"))


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read all records from the files in the ``archive`` column into a DataFrame with ``RECORD_SCHEMA``.

    Lengths, gzip checksums, block digests and payload digests are verified. Corrupt records fail the job if ``strict``
    and otherwise produce a row with ``error`` set. ``payload_digest`` is the hex SHA-1. Revisits have no payload until
    :func:`resolve_revisits` fills it in. Null paths and empty files produce no rows.
    """

    def read_partition(batches: Batches) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            with open_file(archive) as stream:
                for record in read_records(stream):
                    if strict and record.error:
                        raise ValueError(
                            f"{record.error} in {archive} at byte {record.offset}"
                        )
                    rows.append(_record_to_row(archive, record))
                    buffered_bytes += len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield rows_to_columns(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield rows_to_columns(rows)

    paths = archives.select("archive").dropna()
    return map_batches(
        paths.repartition(get_task_count(archives.sparkSession)),
        read_partition,
        RECORD_SCHEMA,
    )


def _record_to_row(archive: str, record: Record) -> dict:
    get_header = record.headers.get
    payload = record.payload
    if payload is None:
        algorithm, digest = parse_digest(get_header("warc-payload-digest", ""))
    else:
        algorithm = "sha1"
        digest = hashlib.sha1(payload).digest()
    page_id = get_header("warc-page-id", "")
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "target_uri": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload": payload,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": digest.hex() if algorithm == "sha1" else None,
        "error": record.error,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload_bytes`` and ``payload`` from its response, whose ``page_id`` becomes ``refers_to``.

    Revisits are joined to responses on record id and digest; unmatched revisits keep nulls in these columns. The input
    is materialized because it is read twice, so drop ``payload`` beforehand if only its size is needed.
    """
    fill_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    revisit_key = expr(
        "if(record_type = 'revisit', concat(refers_to_record, payload_digest), NULL)"
    )
    staged = stage(records.withColumn("_response", revisit_key))
    responses = staged.filter("record_type = 'response'")
    key = concat("record_id", "payload_digest")
    originals = responses.groupBy(key.alias("_response")).agg(
        F.max(struct("page_id", *fill_cols)).alias("_original")
    )
    revisits = skew_join(
        staged.filter("_response IS NOT NULL"),
        originals,
        "_response",
        row_id="record_id",
    ).withColumns(
        {
            "refers_to": col("_original.page_id"),
            **{name: col(f"_original.{name}") for name in fill_cols},
        }
    )
    other_records = staged.filter("_response IS NULL").withColumn(
        "refers_to", lit(None).cast("bigint")
    )
    return other_records.unionByName(revisits.drop("_original")).drop("_response")
