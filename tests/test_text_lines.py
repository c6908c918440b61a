"""Physical lines with any line ends, however a file is split. All damaged text here is made up for the tests."""

from __future__ import annotations

import gzip
import io
import random
import re
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorwise.jobs import preparation
from sectorwise.operators import repair
from sectorwise.sources import text_lines
from sectorwise.sources.extracts import read_delivery_folder
from tests import support
from tests.test_ingestion import random_lines, reference_repair

LINE_ENDING_NAMES = {"\n": "LF", "\r": "CR", "\r\n": "CRLF", "": "none"}
BYTE_FRAGMENTS = (
    b"\r,\n,\r\n,a,\x0b,\xc2,\x85,\xff,\xe2\x80,\xa8,\xed\xa0,\xf0\x9f".split(b",")
)


def reference_lines(data: bytes) -> list[tuple[str, str]]:
    lines = io.StringIO(data.decode(errors="ignore"), newline="")
    return [
        (line.rstrip("\r\n"), LINE_ENDING_NAMES[re.search(r"[\r\n]*\Z", line)[0]])
        for line in lines
    ]


def read_in_splits(data: bytes, split_bytes: int, universal: bool) -> list[tuple]:
    rows = []
    for start in range(0, len(data), split_bytes):
        stream = io.BytesIO(data[max(start - 1, 0) :])
        for lines in text_lines.read_split_lines(
            stream, start, min(start + split_bytes, len(data)), universal
        ):
            rows += zip(*(column.to_pylist() for column in lines.values()))
    return rows


@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join),
    st.integers(1, 12),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=500)
def test_any_splits_and_blocks_give_the_lines_of_the_decoded_file(
    data, split_bytes, block_bytes
):
    with patch.multiple(text_lines, _BLOCK_BYTES=block_bytes, _LEAST_BLOCK_BYTES=1):
        universal, by_line_feed = (
            read_in_splits(data, split_bytes, choice) for choice in (True, False)
        )
    assert [
        (line.decode(errors="ignore"), end) for _, line, end in universal
    ] == reference_lines(data)
    assert [line for _, line, _ in by_line_feed] == [
        line.removesuffix(b"\n") for line in io.BytesIO(data)
    ]
    assert all(
        data[offset:].startswith(line) for offset, line, _ in universal + by_line_feed
    )


def test_a_line_without_an_end_in_sight_is_refused(monkeypatch):
    monkeypatch.setattr(text_lines, "MAX_LINE_BYTES", 100)
    with pytest.raises(ValueError, match="no line ends within 100 bytes"):
        read_in_splits(b"1\ta\r" * 100, 50, universal=False)


def test_a_file_that_cannot_be_unpacked_is_refused(spark, tmp_path):
    (tmp_path / "orgs.tsv.zip").write_bytes(b"PK")
    with pytest.raises(ValueError, match="cannot unpack"):
        read_delivery_folder(spark, str(tmp_path))


def test_every_line_of_a_folder_is_traced_to_the_record_that_repair_makes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(repair, "_TRACED_BYTES", 1000)
    rng = random.Random(7)
    mixed = b"".join(
        line + rng.choice([b"\n", b"\r", b"\r\n"]) for line in random_lines(rng, 3000)
    )
    delivery = {
        ("organizations", "orgs.tsv"): b"header\r" + mixed + b"\xff",
        ("concepts", "concepts/orgs.tsv"): b"1\tone\r more\r2\ttwo",
        ("categories", "categories/any name.gz"): mixed,
        ("categories", "categories/empty"): b"",
    }
    expected, records = [], []
    for (kind, path), data in delivery.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(
            gzip.compress(data) if path.endswith(".gz") else data
        )
        name, record_no = path.rpartition("/")[2], 0
        for line_no, (text, end) in enumerate(reference_lines(data), 1):
            record_no += line_no == 1 or bool(re.match(r"\d+\t", text))
            expected.append((kind, name, line_no, text, end, record_no))
        texts = reference_repair([text.encode() for text, _ in reference_lines(data)])
        records += [(kind, name, *numbered) for numbered in enumerate(texts, 1)]

    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines = read_delivery_folder(spark, str(tmp_path), universal_newlines=True)
        support.assert_same_rows(
            preparation.trace_record_lineage(spark, str(tmp_path)), expected
        )
    repaired = repair.repair_records(lines).select(
        "kind", "file_name", "record_no", "record_text"
    )
    support.assert_same_rows(repaired, records)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert lines.rdd.getNumPartitions() > 5 and not re.search(
        "Exchange|ExistingRDD", plan
    )
