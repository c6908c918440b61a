"""Tests for WARC archives: lossless round trips, revisit records and corrupt files."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import shutil

import duckdb
import pytest
from pyspark.errors import PythonException

from sectorwise.llm import queries, queries_sql, warc
from sectorwise.llm.corpus import SCHEMAS
from sectorwise.llm.warc_format import make_member, read_records, format_sha1_digest
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, random_prose
from tests.support import assert_matches_sql, assert_same_rows

# Synthetic pages, including content that mimics WARC record framing.
PAGES = [
    *(
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ),
    (
        20,
        "https://example.com/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (21, None, random_prose(random.Random(0), 250_000)),
    *((page_id, "https://example.com/ü", "é" * 500) for page_id in (-3, 30, 31, None)),
    *((page_id, "", "e" * 999) for page_id in (40, 41)),
    *(
        (page_id, "https://example.com/twice", "t" * 2000)
        for page_id in (50, 50, 51, 51)
    ),
    (50, "https://example.com/same-id", "u" * 2000),
]


def resource(payload: bytes) -> bytes:
    return make_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": format_sha1_digest(payload)},
        payload,
    )


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_round_trip_query_matches_reference_sql(spark, sample_dir, tmp_path):
    make_dataframe(spark, PAGES, SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    for data_dir, pattern in (
        (sample_dir, "pages.parquet"),
        (str(tmp_path), "pages.parquet/*.parquet"),
    ):
        connection = duckdb.connect()
        connection.sql(
            f"CREATE VIEW pages AS SELECT page_id, html FROM '{data_dir}/{pattern}'"
        )
        assert_matches_sql(
            queries.warc_round_trip(spark, data_dir),
            connection,
            queries_sql.WARC_ROUND_TRIP,
        )


def test_revisits_refer_to_max_page_id_with_same_payload(spark, tmp_path):
    rng = random.Random(1)
    payloads = [
        None,
        "",
        "a" * 999,
        "a" * 1000,
        "é" * 500,
        "é" * 499,
        random_prose(rng, 300),
    ]
    pages = [
        (page_id, None, rng.choice(payloads))
        for page_id in rng.sample(range(-50, 50), 40)
    ]
    make_dataframe(spark, pages, SCHEMAS["pages"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_page_id = max(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        type_and_reference = (
            ("revisit", max_page_id)
            if len(payload) >= 1000 and page_id < max_page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_same_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_payloads_round_trip_across_archives_ignoring_failed_attempt_output(
    spark, tmp_path
):
    output_dir = tmp_path / "crawl 100% ü"
    archives_df = warc.write_archives(
        make_dataframe(spark, PAGES, SCHEMAS["pages"]),
        str(output_dir),
        archive_bytes=1000,
    )
    archive_paths = sorted(output_dir.glob("*.warc.gz"))
    assert len(archive_paths) == archives_df.count() > 8
    assert gzip.decompress(archive_paths[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    assert warc.read_archives(
        warc.find_archives(spark, str(output_dir))
    ).count() == len(PAGES) + len(archive_paths)

    shutil.copy(archive_paths[0], output_dir / "00000-lost-attempt.warc.gz")
    records_df = warc.resolve_revisits(warc.read_archives(archives_df)).filter(
        "record_type != 'warcinfo'"
    )
    assert_same_rows(
        records_df.selectExpr("page_id", "string(payload)"),
        [(page_id, html or "") for page_id, _, html in PAGES],
    )
    assert records_df.filter("page_id = 21").first().target_uri == "about:blank"


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = warc.write_archives(
        make_dataframe(spark, [], SCHEMAS["pages"]), str(tmp_path / "crawl")
    )
    assert (
        archives_df.count()
        == warc.resolve_revisits(warc.read_archives(archives_df)).count()
        == 0
    )


def test_records_are_read_lazily_with_byte_offsets():
    payloads = [
        random.Random(size).randbytes(size) for size in (10, 0, 8192, 3_000_000, 1)
    ]
    members = list(map(resource, payloads))
    stream = io.BytesIO(b"".join(members))
    records = read_records(stream)
    first_record = next(records)
    assert stream.tell() < 10_000
    expected = [
        (len(b"".join(members[:i])), payload, None)
        for i, payload in enumerate(payloads)
    ]
    assert [
        (record.offset, record.payload, record.error)
        for record in (first_record, *records)
    ] == expected
    assert not list(read_records(io.BytesIO()))


# Each member is corrupted on purpose.
@pytest.mark.parametrize(
    "damaged, error",
    [
        (replace_in_gzip_member(resource(b"hello"), b"hello", b"jello"), "bad_digest"),
        (
            make_member(
                {"WARC-Payload-Digest": format_sha1_digest(b"other")}, b"hello"
            ),
            "bad_digest",
        ),
        (make_member({"WARC-Payload-Digest": "sha1:?"}, b"hello"), "bad_digest"),
        (
            replace_in_gzip_member(resource(b"hello"), b"Length: 5", b"Length: 4"),
            "bad_framing",
        ),
        (
            replace_in_gzip_member(
                resource(b"hello"), b"Length: 5", b"Length: 999999999999999"
            ),
            "bad_framing",
        ),
        (gzip.compress(b"not a record"), "bad_framing"),
        (resource(b"hello")[:-8] + bytes(8), "bad_gzip"),
        (b"junk" * 5000, "bad_gzip"),
    ],
    ids=range(8),
)
def test_reader_reports_corrupt_member_and_continues(damaged, error):
    records = list(
        read_records(io.BytesIO(resource(b"before") + damaged + resource(b"after")))
    )
    assert [record.error for record in records] == [None, error, None]
    assert records[-1].payload == b"after"


def test_truncated_archive_fails_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        resource(b"whole") + resource(b"cut off")[:-20]
    )
    archives_df = warc.find_archives(spark, str(tmp_path))
    assert_same_rows(
        warc.read_archives(archives_df, strict=False).select("error"),
        [(None,), ("bad_gzip",)],
    )
    with pytest.raises(PythonException, match="bad_gzip in .*cut.warc.gz"):
        warc.read_archives(archives_df).collect()


def test_reader_accepts_format_variants_from_other_writers():
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n  msgtype=response\r\n"
        b"WARC-Payload-Digest: SHA-256:%s\r\ncontent-length: 21\r\n\r\nHTTP/1.0 200 OK\n\nbody\r\n\r\n"
    ) % hashlib.sha256(b"body").hexdigest().encode()
    records = list(read_records(io.BytesIO(gzip.compress(record * 2))))
    assert [(record.payload, record.error) for record in records] == [
        (b"body", None)
    ] * 2
