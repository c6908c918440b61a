"""Tests that streaming results converge to the batch result despite out-of-order input and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from sectorwise import search
from sectorwise.operators import ordering, repair
from sectorwise.sources.tables import read_stream, read_table
from sectorwise.streaming.records import RecordStream
from tests.odd_tables import to_arrow
from tests.support import assert_matches_sql, assert_same_rows, settings


def drain(stream, input_dir, table_name, batch):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
    stream.start(
        read_stream(stream.spark, str(input_dir), table_name, files_per_batch=1)
    ).awaitTermination()


def test_late_lines_merge_orphan_split_record_and_create_new_orphan(spark, tmp_path):
    gap = 10**6
    steps = [
        ({2 * gap: b"b", 4 * gap: b"d"}, [(2 * gap, " b d", True)]),
        ({gap: b"1\ta"}, [(gap, "1\ta b d", False)]),
        ({3 * gap: b"2\tc"}, [(gap, "1\ta b", False), (3 * gap, "2\tc d", False)]),
        (
            {0: b"head", 5 * gap: b"e"},
            [(0, " head", True), (gap, "1\ta b", False), (3 * gap, "2\tc d e", False)],
        ),
    ]
    stream = RecordStream(spark, str(tmp_path / "out"))
    for lines, expected in steps:
        rows = [
            {"line_id": line_id, "file_name": "f", "line": line}
            for line_id, line in lines.items()
        ]
        drain(stream, tmp_path / "in", "raw_org_lines", to_arrow("raw_org_lines", rows))
        assert_same_rows(
            stream.result().select("record_id", "record_text", "is_orphan"), expected
        )


def test_late_line_rereads_only_nearby_lines(spark, tmp_path, monkeypatch):
    stream = RecordStream(spark, str(tmp_path / "out"))
    input_files = []
    place_pieces = repair.place_pieces

    def ingest_lines(lines: dict[int, bytes]) -> None:
        rows = [
            {"line_id": line_id, "file_name": "f", "line": line}
            for line_id, line in lines.items()
        ]
        drain(stream, tmp_path / "in", "raw_org_lines", to_arrow("raw_org_lines", rows))

    def place_pieces_spy(pieces, links):
        input_files.extend(pieces.inputFiles())
        return place_pieces(pieces, links)

    for batch in range(3):
        ingest_lines(
            {
                (100 * batch + chunk) << ordering.CHUNK_BITS: b"1\tstart"
                for chunk in range(100)
            }
        )
    monkeypatch.setattr(repair, "place_pieces", place_pieces_spy)
    ingest_lines({(50 << ordering.CHUNK_BITS) + 1: b"late"})
    assert {path.split("/")[-3] for path in input_files} == {"batch=0", "batch=3"}
    assert spark.read.parquet(*input_files).count() < 40
    assert_same_rows(
        stream.result().groupBy("record_text").count(),
        [("1\tstart", 299), ("1\tstart late", 1)],
    )
