"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree whose leaves cover a few pre-tokens each and whose nodes store character and token
counts. No token spans a leaf boundary, so leaf counts sum exactly. An edit locates the affected leaves by character
offset, re-encodes only those leaves, and updates their ancestors' sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import add, sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectorwise.llm.chunks import Chunk
from sectorwise.llm.corpus import select_text_columns
from sectorwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from sectorwise.llm.tokenizer import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder
from sectorwise.runtime import ensure_parallelism

# Target number of segments in a new leaf. Edits can double this before the tree is rebuilt with more leaves.
SEGMENTS_PER_LEAF = 32

TREE_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"
EDITED_TREE_SCHEMA = (
    f"{TREE_SCHEMA}, tokens_before bigint, n_edits bigint, encoded_chars bigint"
)
EDITS_SCHEMA = "array<struct<position: bigint, deleted: bigint, inserted: string>>"


@dataclass(frozen=True)
class _Segments:
    """Cumulative character and token counts at the segment boundaries of an encoded text span."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_each(cls, chunk: Chunk, encoder: Encoder) -> list[_Segments]:
        offsets = encoder.segment_offsets(chunk)
        chars, (_, tokens) = chunk.characters_before(offsets), encoder.encode_segments(
            chunk, offsets
        )
        bounds = offsets.searchsorted(chunk.offsets).tolist()
        return [
            cls(chars[first : last + 1], tokens[first : last + 1])
            for first, last in zip(bounds, bounds[1:])
        ]

    def usual_leaves(self) -> int:
        return (len(self.chars) - 1) // SEGMENTS_PER_LEAF + 1

    def leaves(self, n_leaves: int) -> Iterator[list[int]]:
        """Split the segments evenly into ``n_leaves`` leaves; yield their character counts, then their token counts."""
        bounds = [
            (len(self.chars) - 1) * leaf // n_leaves for leaf in range(n_leaves + 1)
        ]
        for prefix_sums in (self.chars[bounds].tolist(), self.tokens[bounds].tolist()):
            yield list(map(sub, prefix_sums[1:], prefix_sums))


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a complete binary sum tree as a list, with the root at 1 and children at ``2n`` and ``2n + 1``."""
    level = tree = leaves + [0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [0, *tree]


@dataclass
class SegmentTree:
    char_sums: list[int]
    token_sums: list[int]

    def find(self, char_index: int) -> tuple[int, int]:
        """Return the leaf containing ``char_index`` (or the nearest leaf) and its starting character offset."""
        sums, node, offset = self.char_sums, 1, 0
        char_index = min(max(char_index, 0), sums[1] - 1)
        while 2 * node < len(sums):
            node *= 2
            if offset + sums[node] <= char_index:
                offset, node = offset + sums[node], node + 1
        return node, offset

    def replace(self, nodes: range, segments: _Segments) -> None:
        """Replace a range of leaves with re-encoded segments and update their ancestors' sums."""
        if segments.usual_leaves() > 2 * len(nodes):
            return self._regrow(nodes, segments)
        for sums, leaves in zip(
            (self.char_sums, self.token_sums), segments.leaves(len(nodes))
        ):
            sums[nodes.start : nodes.stop] = leaves
            first, last = nodes[0], nodes[-1]
            while first > 1:
                first, last = first // 2, last // 2
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _regrow(self, nodes: range, segments: _Segments) -> None:
        """Rebuild the tree with more leaves for ``segments``, dropping empty ones. Other leaves keep their counts."""
        counts = list(zip(self.char_sums, self.token_sums))
        counts[nodes.start : nodes.stop] = zip(
            *segments.leaves(segments.usual_leaves())
        )
        leaves = [
            (chars, tokens)
            for chars, tokens in counts[len(self.char_sums) // 2 :]
            if chars
        ]
        self.char_sums, self.token_sums = (
            _build_sum_tree(list(leaf_counts)) for leaf_counts in zip(*leaves)
        )


@dataclass
class _EditableDocument:
    """Mutable state of a document while its edits are applied."""

    text: str
    tree: SegmentTree
    edits: list[dict]
    encoded_chars: int = 0

    def make(
        self, position: int | None, deleted: int | None, inserted: str | None
    ) -> tuple[range, str]:
        """Apply one edit to the text and return the affected leaves and their new text.

        The affected range includes one character on each side, as these determine whether a leaf boundary stays valid.
        """
        size, inserted = len(self.text), inserted or ""
        start = size if position is None else min(max(position, 0), size)
        stop = min(start + max(deleted or 0, 0), size)
        (first, first_offset), (last, last_offset) = self.tree.find(
            start - 1
        ), self.tree.find(stop)
        region = (
            self.text[first_offset:start]
            + inserted
            + self.text[stop : last_offset + self.tree.char_sums[last]]
        )
        self.text = "".join([self.text[:start], inserted, self.text[stop:]])
        self.encoded_chars += len(region)
        return range(first, last + 1), region


def _trees_to_columns(trees: list[SegmentTree]) -> Columns:
    return {
        "n_tokens": [tree.token_sums[1] for tree in trees],
        "char_sums": [tree.char_sums for tree in trees],
        "token_sums": [tree.token_sums for tree in trees],
    }


def _build_chunk_trees(chunk: Chunk, encoder: Encoder) -> list[SegmentTree]:
    return [
        SegmentTree(*map(_build_sum_tree, doc.leaves(doc.usual_leaves())))
        for doc in _Segments.of_each(chunk, encoder)
    ]


def _edit_rows(
    rows: pa.RecordBatch, trees: list[SegmentTree], encoder: Encoder
) -> Columns:
    """Apply the edits in ``doc_id, text, edits`` rows, update their trees and return ``EDITED_TREE_SCHEMA`` columns."""
    tokens_before = [tree.token_sums[1] for tree in trees]
    inputs = zip(rows["text"].to_pylist(), trees, rows["edits"].to_pylist())
    documents = [
        _EditableDocument(text or "", tree, list(filter(None, edits or [])))
        for text, tree, edits in inputs
    ]
    _apply_batched_edits(documents, encoder)
    return {
        "doc_id": rows["doc_id"],
        "text": [document.text for document in documents],
        **_trees_to_columns([document.tree for document in documents]),
        "tokens_before": tokens_before,
        "n_edits": [len(document.edits) for document in documents],
        "encoded_chars": [document.encoded_chars for document in documents],
    }


def build_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode each text once and return it with its segment tree, using ``TREE_SCHEMA``.

    ``n_tokens`` is the token count without special tokens. Null text becomes an empty string with no tokens. Every
    row gets a tree, including duplicates and rows with a null ``doc_id``. Each text is encoded in full regardless of
    length and must fit in a single task's memory. Empty input returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def build_partition(batches: Batches) -> Iterator[Columns]:
        for rows, chunk in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
            trees = _build_chunk_trees(chunk, get_encoder())
            yield {
                "doc_id": rows["doc_id"],
                "text": rows["text"].fill_null(""),
                **_trees_to_columns(trees),
            }

    return map_batches(
        ensure_parallelism(select_text_columns(docs)), build_partition, TREE_SCHEMA
    )


def build_and_edit_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Combine :func:`build_trees` and :func:`apply_edits` in one pass, for documents with an ``edits`` column.

    No join or shuffle is needed, so each input row produces exactly one output row regardless of its ``doc_id``.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def build_and_edit(batches: Batches) -> Iterator[Columns]:
        for rows, chunk in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
            yield _edit_rows(
                rows, _build_chunk_trees(chunk, get_encoder()), get_encoder()
            )

    return map_batches(
        ensure_parallelism(select_text_columns(docs, col("edits"))),
        build_and_edit,
        EDITED_TREE_SCHEMA,
    )


def apply_edits(
    trees: DataFrame, revisions: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Apply edits to the output of :func:`build_trees` or of a previous call, updating both texts and trees.

    Each row of ``revisions`` has a ``doc_id`` and an ``edits`` array matching ``EDITS_SCHEMA``. Edits are applied in
    order: each replaces ``deleted`` code points at the zero-based ``position`` with ``inserted``. The result has the
    ``TREE_SCHEMA`` columns plus ``tokens_before``, ``n_edits`` and ``encoded_chars`` (characters re-encoded).

    Spans are clamped to the text. A null position means the end of the text, other null fields count as empty, and
    null edits are skipped. Documents with no revision or a null id are returned unchanged. A document with several
    revisions produces one row per revision, each applied to the stored text. Unmatched revisions are ignored, so an
    empty ``trees`` returns no rows.
    """
    get_encoder = broadcast_encoder(trees.sparkSession, tokenizer)

    def edit_partition(batches: Batches) -> Iterator[Columns]:
        for rows, _ in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
            stored_sums = zip(
                rows["char_sums"].to_pylist(), rows["token_sums"].to_pylist()
            )
            yield _edit_rows(
                rows, [SegmentTree(*sums) for sums in stored_sums], get_encoder()
            )

    base = trees.select("doc_id", "text", "n_tokens", "char_sums", "token_sums")
    joined = base.join(
        revisions.select(col("doc_id").cast("bigint").alias("doc_id"), "edits"),
        "doc_id",
        "left",
    )
    return map_batches(joined, edit_partition, EDITED_TREE_SCHEMA)


def _apply_batched_edits(documents: list[_EditableDocument], encoder: Encoder) -> None:
    """Apply edits in rounds of one per document, so that each round's regions are encoded in a single batch."""
    edit_index = 0
    while documents := [
        document for document in documents if edit_index < len(document.edits)
    ]:
        leaf_ranges, regions = zip(
            *(document.make(**document.edits[edit_index]) for document in documents)
        )
        encoded = _Segments.of_each(
            Chunk.of(pa.array(regions, pa.large_string())), encoder
        )
        for document, nodes, segments in zip(documents, leaf_ranges, encoded):
            document.tree.replace(nodes, segments)
        edit_index += 1
