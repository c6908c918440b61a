"""Test that sequence packing uses best-fit placement and packs every token exactly once."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from sectorwise.llm import packing, queries
from sectorwise.llm.packing import BestFitPacker, DocumentSpan
from tests.llm.support import (
    make_dataframe,
    make_edge_case_documents,
    reference_token_ids,
)


def make_piece(length: int) -> DocumentSpan:
    return DocumentSpan(length, length, 0, bytes(4 * length))


def piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(size=10, limit=2, max_padding=10)
    assert [
        piece_lengths(packer.pack(make_piece(length))) for length in (5, 7, 2, 6)
    ] == [[], [], [], [[7, 2]]]
    assert piece_lengths(packer.pack(make_piece(24))) == [[10], [10], [6, 4]]
    assert piece_lengths(packer.open) == [[5]]


def test_splits_document_to_fill_window_exceeding_max_padding():
    packer = BestFitPacker(size=10, limit=1, max_padding=2)
    assert [piece_lengths(packer.pack(make_piece(length))) for length in (8, 7, 9)] == [
        [],
        [[8]],
        [[7, 3]],
    ]
    assert [(piece.start, piece.length) for piece in packer.open[0].pieces] == [(3, 6)]


@pytest.mark.parametrize("max_padding", [0, 3])
def test_open_windows_are_bounded_and_at_most_one_exceeds_max_padding(max_padding):
    rng, packer, emitted = random.Random(0), BestFitPacker(100, 4, max_padding), []
    sizes = [rng.randint(1, 250) for _ in range(2000)]
    for size in sizes:
        emitted += packer.pack(make_piece(size))
        assert len(packer.open) <= 4
    emitted += packer.drain()
    assert sum(map(sum, piece_lengths(emitted))) == sum(sizes)
    assert (
        all(window.room >= 0 for window in emitted)
        and min(map(min, piece_lengths(emitted))) > 0
    )
    assert sum(window.room > max_padding for window in emitted) <= 1


def test_every_token_of_edge_case_documents_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_TASKS", 2)
    documents = make_edge_case_documents(long_words=100_000)
    sequences = packing.pack_documents(
        make_dataframe(spark, documents), size=256, open_windows=3
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    packed_counts = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 256
        assert sequence.padding == (0 if len(ids).bit_count() == 1 else 256 - len(ids))
        assert [0, *(p.offset + p.length for p in sequence.pieces)] == [
            *(p.offset for p in sequence.pieces),
            len(ids),
        ]
        for p in sequence.pieces:
            packed_counts.update(
                (p.doc_id, p.doc_tokens, p.start + i, ids[p.offset + i])
                for i in range(p.length)
            )
    encoded = [(doc_id, reference_token_ids(text) + [1]) for doc_id, text in documents]
    assert packed_counts == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in encoded
        for i, token in enumerate(ids)
    )


def test_empty_table_returns_no_sequences(spark):
    assert (
        packing.pieces(packing.pack_documents(make_dataframe(spark, []))).count() == 0
    )


def test_query_packs_sample_with_little_padding(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array(reference_token_ids(row["text"]) + [1], "<u4")
        for row in rows
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(tokens_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(p.length for p in pieces) == total_tokens
    assert total_tokens / (2048 * len({p.sequence_id for p in pieces})) > 0.995


def test_packer_matches_naive_best_fit():
    rng, packer, free_slots = (
        random.Random(1),
        BestFitPacker(size=100, limit=5, max_padding=100),
        [],
    )
    for length in (rng.randint(1, 99) for _ in range(3000)):
        emitted = []
        if all(free < length for free in free_slots):
            if len(free_slots) == 5:
                emitted.append(free_slots.pop(free_slots.index(min(free_slots))))
            free_slots.append(100)
        free_slots[
            free_slots.index(min(free for free in free_slots if free >= length))
        ] -= length
        emitted, free_slots = emitted + [0] * free_slots.count(0), list(
            filter(None, free_slots)
        )
        assert [window.room for window in packer.pack(make_piece(length))] == emitted
        assert [window.room for window in packer.open] == sorted(free_slots)
