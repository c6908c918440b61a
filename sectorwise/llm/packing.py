"""Training sequence packing with bounded-space best-fit bin packing (Csirik and Johnson, Algorithmica 2001).

Each task tokenizes its documents as a stream and keeps a bounded number of windows (bins) open, so neither text nor
token IDs need a shuffle. Only the windows still open at the end of a task are shuffled, to be merged with those of
adjacent tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr, inline

from sectorwise.llm.corpus import select_text_columns
from sectorwise.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_groups,
    get_partition_id,
    iter_text_chunks,
)
from sectorwise.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    END_ID,
    ID_BYTES,
    broadcast_encoder,
)
from sectorwise.runtime import ensure_parallelism, stage

SEQUENCE_TOKENS = 2048
MAX_OPEN_WINDOWS = 64
MAX_PADDING = 8
# Number of tasks whose leftover windows are merged together. Bounds the memory used by each merge task.
MERGED_TASKS = 16

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

# A sequence ID has the partition ID in its high bits and a per-partition counter in this many low bits.
_COUNTER_BITS = 32
_REMAINING_CAPACITY_KEY = attrgetter("room")


class DocumentSpan(NamedTuple):
    """A contiguous span of token IDs at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> DocumentSpan:
        return DocumentSpan(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class Window:
    """A training sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[DocumentSpan]

    def add(self, span: DocumentSpan) -> None:
        self.pieces.append(span)
        self.room -= span.length

    def to_row(self, sequence_id: int) -> dict:
        layout, offset = [], 0
        for span in self.pieces:
            layout.append(
                (span.doc_id, span.start, span.length, span.doc_tokens, offset)
            )
            offset += span.length
        ids = b"".join(span.ids for span in self.pieces)
        return {
            "sequence_id": sequence_id,
            "n_tokens": offset,
            "token_ids": ids,
            "pieces": layout,
        }

    @classmethod
    def from_row(cls, row: dict, size: int) -> Window:
        window = cls(size, [])
        for span in row["pieces"]:
            ids = row["token_ids"][
                span["offset"] * ID_BYTES : (span["offset"] + span["length"]) * ID_BYTES
            ]
            window.add(
                DocumentSpan(span["doc_id"], span["doc_tokens"], span["start"], ids)
            )
        return window


class BestFitPacker:
    """Best-fit bin packer with up to ``limit`` open windows of ``size`` tokens, sorted from fullest to emptiest."""

    def __init__(
        self, size: int, limit: int, max_padding: int, windows: Iterable[Window] = ()
    ):
        self.size = size
        self.limit = limit
        self.max_padding = max_padding
        self.open = sorted(windows, key=_REMAINING_CAPACITY_KEY)

    def pack(self, document: DocumentSpan) -> Iterator[Window]:
        """Pack a document, splitting it into window-sized spans if needed, and yield any windows that close."""
        for start in range(0, document.length, self.size):
            yield from self._place(document.part(start, start + self.size))

    def _place(self, span: DocumentSpan) -> Iterator[Window]:
        if (
            len(self.open) >= self.limit
            and self.open[-1].room < span.length < self.size
        ):
            fullest = self.open.pop(0)
            if (remaining_capacity := fullest.room) > self.max_padding:
                fullest.add(span.part(0, remaining_capacity))
                span = span.part(remaining_capacity, span.length)
            yield fullest
        best_fit_idx = bisect_left(self.open, span.length, key=_REMAINING_CAPACITY_KEY)
        window = (
            self.open.pop(best_fit_idx)
            if best_fit_idx < len(self.open)
            else Window(self.size, [])
        )
        window.add(span)
        if window.room:
            insort(self.open, window, key=_REMAINING_CAPACITY_KEY)
        else:
            yield window

    def drain(self) -> Iterator[Window]:
        """Flush all windows, repacking the emptiest into the others until at most one exceeds ``max_padding``."""
        while len(self.open) > 1 and self.open[-2].room > self.max_padding:
            emptiest = self.open.pop()
            self.limit = len(self.open)
            for span in sorted(emptiest.pieces, key=attrgetter("length"), reverse=True):
                yield from self._place(span)
        yield from self.open


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    size: int = SEQUENCE_TOKENS,
    open_windows: int = MAX_OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack all tokens into sequences of at most ``size`` tokens.

    Each document goes into the best-fitting open window. If it fits in none and the open window limit is reached, the
    fullest window is closed. If that would leave more than ``max_padding`` unused positions, the document is split to
    fill them; with ``max_padding=size``, only documents longer than a window are split. At most one sequence per
    ``MERGED_TASKS`` tasks exceeds ``max_padding``.

    The result has the ``SEQUENCE_SCHEMA`` columns plus ``padding``, the number of tokens a loader must add to reach
    ``size``, or zero if the sequence length is a power of two. Null or empty text yields only ``end_id``. A null
    ``doc_id`` is preserved, duplicate rows are each packed, and empty input returns no sequences. Best-fit ties go to
    the window that has had that remaining capacity the longest.
    """
    if min(size, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "size and open_windows must be positive, and max_padding must not be negative"
        )
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        packer = BestFitPacker(size, open_windows, max_padding)
        sequence_ids = count(get_partition_id() << _COUNTER_BITS)
        for rows, chunk in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
            ids, offsets = encoder().encode(chunk, end_id)
            bounds = zip(
                rows["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            )
            documents = (
                DocumentSpan(doc_id, end - start, 0, ids[start:end].tobytes())
                for doc_id, start, end in bounds
            )
            if closed_rows := [
                window.to_row(next(sequence_ids))
                for doc in documents
                for window in packer.pack(doc)
            ]:
                yield {
                    **rows_to_columns(closed_rows),
                    "is_leftover": [False] * len(closed_rows),
                }
        if leftover_rows := [
            window.to_row(next(sequence_ids)) for window in packer.open
        ]:
            yield {
                **rows_to_columns(leftover_rows),
                "is_leftover": [True] * len(leftover_rows),
            }

    def merge_leftovers(leftovers: pa.Table) -> Columns:
        rows = leftovers.sort_by("sequence_id").to_pylist()
        packer = BestFitPacker(
            size, len(rows), max_padding, (Window.from_row(row, size) for row in rows)
        )
        # The last leftover has the highest sequence ID in its partition, so IDs starting there cannot collide.
        numbered_windows = enumerate(packer.drain(), rows[-1]["sequence_id"])
        return rows_to_columns(
            [window.to_row(sequence_id) for sequence_id, window in numbered_windows]
        )

    # Stage the windows so their contents and IDs stay stable even if a rerun task would see rows in a different order.
    windows = stage(
        map_batches(
            ensure_parallelism(select_text_columns(docs)),
            pack_partition,
            f"{SEQUENCE_SCHEMA}, is_leftover boolean",
        )
    )
    task_group = expr(f"shiftright(sequence_id, {_COUNTER_BITS}) div {MERGED_TASKS}")
    merged = map_groups(
        windows.filter("is_leftover").withColumn("tasks", task_group),
        ["tasks"],
        merge_leftovers,
        SEQUENCE_SCHEMA,
    )
    sequences = (
        windows.filter("NOT is_leftover").drop("is_leftover").unionByName(merged)
    )
    return sequences.withColumn(
        "padding", expr(f"if(bit_count(n_tokens) = 1, 0, {size} - n_tokens)")
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per span, with its document and sequence offsets, token IDs and checksum."""
    span_token_ids = expr(
        f"substring(token_ids, int(offset) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )
    spans = sequences.select(inline("pieces"), "sequence_id", "token_ids").withColumn(
        "token_ids", span_token_ids
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return spans.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
