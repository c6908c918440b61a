"""Tests that wavelet matrices match plain arrays and shard files match the tokenizer output."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard

from sectorwise.llm import queries, token_shards
from sectorwise.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    make_dataframe,
    make_edge_case_documents,
    reference_token_ids,
)
from tests.support import NO_COALESCE_CONF, assert_same_rows, settings

DOCUMENTS = make_edge_case_documents(long_words=100_000)


@pytest.mark.parametrize(
    "size, symbols", [(0, 1), (1, 1), (511, 2), (512, 5), (513, 256), (5000, 70_000)]
)
def test_wavelet_matrix_matches_plain_array(size, symbols):
    sequence = (np.random.default_rng(size).zipf(1.2, size) % symbols).astype(
        np.min_scalar_type(symbols - 1)
    )
    matrix = WaveletMatrix.of(sequence)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == sequence.tolist()
    )
    for symbol in {0, 1, symbols - 1, 2 * symbols, *sequence[:20].tolist()}:
        assert (
            matrix.occurrences(symbol).tolist()
            == np.flatnonzero(sequence == symbol).tolist()
        )
        assert matrix.count(symbol) == (sequence == symbol).sum()
        assert (
            matrix.count(symbol, size // 3, size // 2)
            == (sequence[size // 3 : size // 2] == symbol).sum()
        )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards")
    with settings(spark, NO_COALESCE_CONF):
        token_shards.write_shards(
            make_dataframe(spark, DOCUMENTS), str(path), shard_tokens=1500
        )
    return path


@pytest.fixture(scope="module")
def stored(spark, folder):
    rows = token_shards.read_documents(spark, str(folder)).collect()
    return sorted(
        (row.start, row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    )


def test_documents_round_trip_in_order_with_contiguous_offsets(spark, folder, stored):
    assert_same_rows(
        [row[1:] for row in stored],
        [(doc_id, reference_token_ids(text) + [1]) for doc_id, text in DOCUMENTS],
    )
    assert [doc_id for _, doc_id, _ in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in DOCUMENTS if doc_id is not None),
    ]
    assert [start for start, _, _ in stored] == [
        0,
        *(start + len(token_ids) for start, _, token_ids in stored[:-1]),
    ]
    shards = token_shards.read_manifest(spark, str(folder)).collect()
    assert len(shards) > 8 and all(
        shard.n_tokens <= 1500 or shard.n_docs == 1 for shard in shards
    )


def test_find_count_and_lookup_match_stored_tokens(spark, folder, stored):
    token_rows = [
        (start + offset, token, doc_id, offset)
        for start, doc_id, token_ids in stored
        for offset, token in enumerate(token_ids)
    ]
    query_tokens = [1, *reference_token_ids("the again"), 49_407, 49_405, 10**6]
    matching_rows = [row for row in token_rows if row[1] in query_tokens]
    assert_same_rows(
        token_shards.find_tokens(spark, str(folder), query_tokens), matching_rows
    )
    assert_same_rows(
        token_shards.count_tokens(spark, str(folder), query_tokens),
        Counter(row[1] for row in matching_rows).items(),
    )

    sampled_rows = [*token_rows[::37], token_rows[-1], token_rows[0]]
    positions_df = make_dataframe(
        spark,
        [*((row[0],) for row in sampled_rows), (None,), (-1,), (len(token_rows),)],
        "position bigint",
    )
    assert_same_rows(
        token_shards.lookup_tokens(positions_df, str(folder)), sampled_rows
    )


def test_rejects_corrupt_shard_and_non_empty_output_dir(spark, folder, tmp_path):
    content = bytearray(next(folder.glob("*.wvm")).read_bytes())
    content[len(content) // 2] ^= 1
    (tmp_path / "changed.wvm").write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        token_shards.Shard.read((tmp_path / "changed.wvm").as_uri())
    with pytest.raises(FileExistsError):
        token_shards.write_shards(make_dataframe(spark, DOCUMENTS), str(folder))


def test_empty_input_produces_no_shards(spark, tmp_path):
    token_shards.write_shards(make_dataframe(spark, []), str(tmp_path))
    assert token_shards.read_documents(spark, str(tmp_path)).count() == 0


def test_round_trip_query_checksums_match_reference_token_ids(spark, sample_dir):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array(reference_token_ids(row["text"]) + [1], "<u4")
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(queries.token_shard_round_trip(spark, sample_dir), expected)
