"""Tests for record repair, parsing and the preparation jobs. All malformed input is synthetic."""

from __future__ import annotations

import csv
import gzip
import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sectorwise.functions.fields import WHITE_SPACE
from sectorwise.jobs import preparation
from sectorwise.operators import ordering, repair, scan
from sectorwise.operators.repair import repair_records
from sectorwise.sources.extracts import (
    CATEGORIES,
    OFFSET_BITS,
    ORGANIZATIONS,
    read_delivery_folder,
    read_line_tables,
)
from sectorwise.sources.processed import (
    read_processed,
    read_processed_text,
    write_processed_text,
)
from sectorwise.sources.tables import PROCESSED_SCHEMA, read_output, read_table
from tests.support import NO_COALESCE_CONF, assert_same_rows, settings


def make_lines_df(spark, lines, kind="categories"):
    rows = [(line_id, "only.tsv", line, kind) for line_id, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line binary, kind string"
    )


def reference_repair(lines):
    """Reassemble one file's lines in plain Python and return the text of each record."""
    groups = []
    for line in lines:
        text = line.decode(errors="ignore").replace("\r", "").replace("\n", "")
        first_field, tab, _ = text.partition("\t")
        if tab and first_field.isdecimal():
            groups.append([text])
        else:
            groups = groups or [[""]]
            groups[-1].append(text.strip(WHITE_SPACE))
    return [" ".join(group) for group in groups]


def with_line_ids(file_index, lines):
    """Return ``(line_id, line)`` pairs, where each ID encodes the file index and byte offset."""
    return list(
        zip(
            accumulate(
                (len(line) + 1 for line in lines), initial=file_index << OFFSET_BITS
            ),
            lines,
        )
    )


def random_lines(rng, count):
    valid_utf8 = [
        text.encode()
        for text in (
            "12\t",
            "٣\t",
            "7",
            "a",
            "é",
            "商",
            "😀",
            " ",
            "\t",
            "\r",
            "\xa0",
            "\ufffd",
            "\0",
        )
    ]
    invalid_utf8 = [
        b"\xc3",
        b"\xa9",
        b"\xff",
        b"\xed\xa0\x80",
        b"\xef\xbf",
        b"\xf0\x9f",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
    ]
    return [
        rng.choice([b"", b"5\t"])
        + b"".join(rng.choices(valid_utf8 + invalid_utf8, k=rng.randrange(6)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("chunk_bits", [1, ordering.CHUNK_BITS])
def test_repair_matches_reference_implementation(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(ordering, "CHUNK_BITS", chunk_bits)
    lines = (
        [b"header"] * 5
        + random_lines(random.Random(2), 5000)
        + [b"9\tlong\nline"]
        + [b" tail "] * 20
    )
    records = repair_records(make_lines_df(spark, lines)).orderBy("record_id").collect()

    assert [record.record_text for record in records] == reference_repair(lines)
    assert [record.record_no for record in records] == list(range(1, len(records) + 1))
    assert [record.record_id for record in records if record.is_orphan] == [0]
    assert sum(record.line_count for record in records) == len(lines)
    assert sum(record.invalid_lines for record in records) == sum(
        line.decode(errors="ignore").encode() != line for line in lines
    )


def test_repair_distributes_file_with_sparse_ids_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_WINDOW_BYTES", 0)
    lines = random_lines(random.Random(6), 4000)
    sparse_df = make_lines_df(spark, lines).selectExpr(
        "line_id * line_id * 20000 AS line_id", "file_name", "line", "kind"
    )
    with settings(spark, NO_COALESCE_CONF):
        links_df = repair.link_chunks(
            repair.summarize_chunks(repair.decode_fragments(sparse_df))
        )
        partition_counts = (
            links_df.groupBy(spark_partition_id()).agg(F.count("open_chunk")).collect()
        )
        records = repair_records(sparse_df).orderBy("record_no").collect()
    assert [record.record_text for record in records] == reference_repair(lines)
    assert max(count for _, count in partition_counts) < 0.6 * len(lines)


def test_large_file_without_record_starts_raises_with_file_name(spark, monkeypatch):
    monkeypatch.setattr(repair, "MAX_RECORD_BYTES", 1000)
    assert (
        repair_records(make_lines_df(spark, [b"1;wrong delimiter"] * 50))
        .first()
        .line_count
        == 50
    )
    with pytest.raises(
        ValueError, match="only.tsv has 1800 bytes without a record start"
    ):
        repair_records(make_lines_df(spark, [b"1;wrong delimiter"] * 100))


def test_records_are_parsed_or_rejected_with_first_failure_reason(spark):
    long_field = 'ab""' * 50_000
    expected_by_record = {
        "oid\tlevel": "orphan",
        "1\tGroup": (1, "Group", None, None, None),
        '2\t"a ""b"" c"\t"tab\tinside"\tmid"quote\t \\ ': (
            2,
            'a "b" c',
            "tab\tinside",
            'mid"quote',
            " \\ ",
        ),
        '003\tNA\t""\t"null"\t NA': (3, None, None, None, " NA"),
        f'4\t"{long_field}"': (4, long_field.replace('""', '"'), None, None, None),
        '5\t"closed" early': "quoting",
        '6\t"never""\t\t\t\t\t\t': "quoting",
        "7\ta\tb\tc\td\t": "too_many_fields",
        "٨\tGroup": "bad_id",
        "9223372036854775808\tGroup": "bad_id",
    }
    validated_df = preparation.validate_records(
        make_lines_df(spark, [record.encode() for record in expected_by_record])
    )
    actual = {
        row.record_id: row.reason
        for row in scan.get_rejected_records(validated_df).collect()
    }
    actual |= {
        row.record_id: tuple(row[1:])
        for row in scan.get_valid_records(validated_df, CATEGORIES).collect()
    }
    assert actual == dict(enumerate(expected_by_record.values()))


def test_clean_preserves_order_across_splits_and_overwrites_previous_output(
    spark, tmp_path
):
    lines_by_file = {
        "Organizations.tsv": random_lines(random.Random(3), 4000),
        "organizations-2.tsv": [b"note", b"1\tlast\r"],
        "OrgConcept.tsv": [b"1\tone"],
    }
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "readme.txt").write_text("1\tnot an extract\n")
    for name, lines in lines_by_file.items():
        (tmp_path / "raw" / name).write_bytes(b"\n".join(lines) + b"\n")
    output_dir = tmp_path / "out"
    preparation.clean(
        make_lines_df(spark, [b"1\tfrom an earlier run"]), str(output_dir)
    )

    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.files.maxPartitionBytes": "3000"}
    ):
        lines = read_delivery_folder(spark, str(tmp_path / "raw")).filter(
            "kind = 'organizations'"
        )
        lines_with_ids = [
            (row.line_id, row.line) for row in lines.orderBy("line_id").collect()
        ]
        preparation.clean_folder(spark, str(tmp_path / "raw"), str(output_dir))

    assert lines_with_ids == with_line_ids(
        1, lines_by_file["Organizations.tsv"]
    ) + with_line_ids(2, lines_by_file["organizations-2.tsv"])
    output_by_file = {
        partition_dir.name.removeprefix("file_name="): b"".join(
            map(Path.read_bytes, sorted(partition_dir.glob("part-*")))
        ).decode()
        for partition_dir in output_dir.glob("clean/kind=*/file_name=*")
    }
    assert output_by_file == {
        name: "\n".join(reference_repair(lines)) + "\n"
        for name, lines in lines_by_file.items()
    }


def test_dir_without_extracts_raises_before_writing_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("1\tnot an extract\n")
    with pytest.raises(FileNotFoundError, match="no organization"):
        preparation.prepare_folder(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "stranger", ["members.tsv", "concept-categories.tsv", "_orgs.tsv", "more/orgs.tsv"]
)
def test_unexpected_file_raises_unless_explicitly_ignored(spark, tmp_path, stranger):
    extracts = [
        "Organizations.tsv",
        "orgs-0002.tsv",
        "2027-organizations.tsv",
        "new orgs + 100%.tsv",
    ]
    for name in (*extracts, "_SUCCESS", stranger):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("1\tname\n")
    with pytest.raises(ValueError, match=stranger.split("/")[0]):
        read_delivery_folder(spark, str(tmp_path))
    lines_df = read_delivery_folder(
        spark, str(tmp_path), ignore=[stranger.split("/")[0]]
    )
    assert_same_rows(
        lines_df.select("file_name", "kind"),
        [(name, "organizations") for name in extracts],
    )


def test_plain_and_gzip_reads_preserve_byte_order_mark_and_line_offsets(
    spark, tmp_path
):
    lines = [b"\xef\xbb\xbf1\tfirst", *[b"2\tnext"] * 1000]
    (tmp_path / "orgs.tsv").write_bytes(b"\n".join(lines))
    (tmp_path / "concepts.tsv.gz").write_bytes(gzip.compress(b"\n".join(lines)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_delivery_folder(spark, str(tmp_path))
    assert_same_rows(
        lines_df.select("line_id", "line"),
        with_line_ids(0, lines) + with_line_ids(1, lines),
    )


def test_prepare_writes_parquet_tsv_and_quarantine(spark, odd_dir, tmp_path):
    lines_df = read_line_tables(spark, odd_dir)
    (tmp_path / "processed").mkdir()
    (tmp_path / "processed" / "part-00000.parquet").write_bytes(
        b"left by a stopped run"
    )
    processed_df = preparation.prepare(lines_df, str(tmp_path))

    assert sorted(row.row_id for row in processed_df.collect()) == list(
        range(processed_df.count())
    )
    assert_same_rows(
        read_processed(spark, str(tmp_path / "processed.tsv")), processed_df
    )
    quarantine_df = read_output(spark, str(tmp_path), "quarantine")
    assert {row.reason for row in quarantine_df.collect()} == {
        "orphan",
        "quoting",
        "too_many_fields",
        "bad_id",
    }


def test_tsv_export_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices('ab \t\n\r""\\#,é商\0', k=rng.randrange(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        (i, -i, text, None, text, None, None, "name_concept", text, 2**62 + i)
        for i, text in enumerate(texts)
    ]
    export_path = write_processed_text(
        spark.createDataFrame(rows, PROCESSED_SCHEMA), str(tmp_path)
    )
    assert_same_rows(read_processed_text(spark, export_path), rows)

    csv_reader_names = {}
    for part_file in Path(export_path).glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as stream:
            csv_reader_names |= {
                int(row["row_id"]): row["name_org"]
                for row in csv.DictReader(stream, delimiter="\t")
            }
    assert csv_reader_names == dict(enumerate(texts))


def test_reads_export_with_unnamed_index_and_float_ids(spark, tmp_path):
    export_path = tmp_path / "full.tsv"
    export_path.write_text(
        "\toid\tname_org\toc_id\tBusiness\tGroup\tIndustry\tname_concept\tacronym\tcanon_oid\n"
        "0\t5\tAcme\t17\tb\tg\ti\tNone\t\t5.0\n"
    )
    assert_same_rows(
        read_processed(spark, str(export_path)),
        [(0, 5, "Acme", 17, "b", "g", "i", None, None, 5)],
    )


def test_upsert_delivery_is_idempotent(spark, odd_dir, tmp_path):
    lines_df = read_line_tables(spark, odd_dir, ORGANIZATIONS)
    preparation.initialize_register(
        read_table(spark, odd_dir, "organizations"), str(tmp_path)
    )
    merged_rows = preparation.upsert_delivery(lines_df, str(tmp_path)).collect()
    assert {row.origin for row in merged_rows} == {"stored", "delivered", "both"}

    preparation.initialize_register(
        read_table(spark, odd_dir, "organizations"), str(tmp_path)
    )
    assert_same_rows(preparation.upsert_delivery(lines_df, str(tmp_path)), merged_rows)
    assert read_output(spark, str(tmp_path), "quarantine").count() > 0
    with pytest.raises(ValueError, match="started from other organizations"):
        preparation.initialize_register(
            read_table(spark, odd_dir, "organizations").filter("oid != 1"),
            str(tmp_path),
        )
