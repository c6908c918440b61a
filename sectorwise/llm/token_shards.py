"""Store a tokenized corpus as compressed shards, each a wavelet matrix that can be searched without decoding.

A folder contains the shard files and a Parquet ``manifest`` table listing each shard and its global ``start``
position. A shard file has the magic bytes ``WVM1``, then one checksummed zstd frame of these little-endian arrays::

    sizes      3 x int64    counts of documents, tokens and distinct token ids
    doc_ids    int64 each   0 for null
    offsets    int64 each   start offset of each document's tokens, plus the final end offset
    alphabet   int64 each   distinct token ids by descending frequency; the matrix stores indices into this list
    has_id     1 byte each  doc_id validity mask, padded to a multiple of 8
    planes     remainder    the bit-planes; their rank directories are rebuilt on first use
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit

from sectorwise.functions.expressions import array_literal_sql
from sectorwise.llm.chunks import (
    to_binary_array,
    find_run_offsets,
    sizes_to_offsets,
    batch_slices,
)
from sectorwise.llm.corpus import text_hash, select_text_columns
from sectorwise.llm.tasks import (
    Batches,
    Columns,
    create_file,
    map_batches,
    open_file,
    get_partition_id,
    iter_text_chunks,
)
from sectorwise.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    END_ID,
    Encoder,
    broadcast_encoder,
)
from sectorwise.llm.wavelet import WaveletMatrix
from sectorwise.operators.skew import skew_join
from sectorwise.runtime import stage, get_task_count
from sectorwise.sources import files

SHARD_TOKENS = 1 << 21
MANIFEST = "manifest"

_MAGIC = b"WVM1"
_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"


@dataclass(frozen=True)
class Shard:
    """Complete documents whose token ids are concatenated into one wavelet matrix."""

    doc_ids: pa.Array
    offsets: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> Shard:
        """Build a shard. Remapping ids by frequency saves bit-planes and leaves the upper ones mostly zero for zstd."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        symbols = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
        symbols[alphabet] = np.arange(len(alphabet))
        return cls(
            doc_ids, sizes_to_offsets(sizes), alphabet, WaveletMatrix.of(symbols[ids])
        )

    def to_bytes(self) -> bytes:
        sizes = [len(self.doc_ids), self.matrix.size, len(self.alphabet)]
        metadata = np.concatenate(
            [sizes, self.doc_ids.fill_null(0), self.offsets, self.alphabet], dtype="<i8"
        )
        has_id = np.pad(
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            (0, -len(self.doc_ids) % 8),
        )
        content = metadata.tobytes() + has_id.tobytes() + self.matrix.packed.tobytes()
        return _MAGIC + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            content
        )

    @classmethod
    def read(cls, uri: str) -> Shard:
        with open_file(uri) as stream:
            if stream.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{uri} is not a token shard")
            words = np.frombuffer(zstandard.decompress(stream.read()), "<i8")
        n_docs, n_tokens, n_symbols = words[:3].tolist()
        arrays = np.split(
            words[3:], np.cumsum([n_docs, n_docs + 1, n_symbols, (n_docs + 7) // 8])
        )
        doc_ids, offsets, alphabet, has_id, planes = arrays
        is_null = ~has_id.view(bool)[:n_docs]
        return cls(
            pa.array(doc_ids, mask=is_null),
            offsets,
            alphabet,
            WaveletMatrix(planes.view(np.uint8), n_tokens),
        )

    def symbols(self, token_ids: list[int]) -> list[int]:
        """Return the matrix symbols for the given token ids, skipping ids not in the shard."""
        return np.flatnonzero(np.isin(self.alphabet, token_ids)).tolist()

    def locate(self, positions: np.ndarray) -> Columns:
        """Map each shard position to its ``doc_id`` and its ``offset`` within that document."""
        doc_indices = self.offsets.searchsorted(positions, "right") - 1
        return {
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
        }


def _build_shards(
    batches: Batches, encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    doc_ids = pa.array([], pa.int64())
    sizes = np.empty(0, np.int64)
    ids = np.empty(0, np.uint32)
    for rows, chunk in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
        chunk_token_ids, offsets = encoder.encode(chunk, end_id)
        doc_ids = pa.concat_arrays([doc_ids, rows["doc_id"]])
        sizes = np.append(sizes, np.diff(offsets))
        ids = np.append(ids, chunk_token_ids)
        *full_slices, remainder = batch_slices(sizes, shard_tokens)
        for doc_slice in full_slices:
            shard_token_ids, ids = np.split(ids, [sizes[doc_slice].sum()])
            yield Shard.of(doc_ids[doc_slice], sizes[doc_slice], shard_token_ids)
        doc_ids = doc_ids[remainder]
        sizes = sizes[remainder]
    if len(sizes):
        yield Shard.of(doc_ids, sizes, ids)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    Each shard holds complete documents totaling at most ``shard_tokens`` tokens; a longer document gets its own shard.
    Null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort first, ties are broken by text hash,
    and duplicate rows are preserved. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    manifest_path = files.join_path(folder, MANIFEST)
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token shards")
    uri = files.to_qualified_uri(spark, folder)
    get_encoder = broadcast_encoder(spark, tokenizer)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        start = 0
        for shard in _build_shards(batches, get_encoder(), end_id, shard_tokens):
            name, stream = create_file(uri, ".wvm")
            with stream:
                stream.write(shard.to_bytes())
            yield {
                "file": [name],
                "first_doc_id": shard.doc_ids[:1],
                "last_doc_id": shard.doc_ids[-1:],
                "n_docs": [len(shard.doc_ids)],
                "n_tokens": [shard.matrix.size],
                "start": [start],
                "part": [get_partition_id()],
            }
            start += shard.matrix.size

    sort_keys = ("doc_id", "text_hash")
    sorted_docs = (
        select_text_columns(docs, text_hash())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = stage(
        map_batches(sorted_docs, write_partition, f"{_MANIFEST_SCHEMA}, part int")
    )

    # Collect one token total per partition to convert partition-local start offsets to global ones.
    totals = dict(manifest.groupBy("part").sum("n_tokens").collect())
    partition_offsets = sizes_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=0))]
    ).tolist()
    global_start = expr(
        f"start + {array_literal_sql(partition_offsets, 'bigint')}[part]"
    )
    manifest.withColumn("start", global_start).drop("part").write.parquet(manifest_path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with ``file`` expanded to a full path."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.join_path(folder, MANIFEST)
    )
    return manifest.withColumn(
        "file", concat(lit(files.to_qualified_uri(spark, folder) + "/"), "file")
    )


def _map_shards(
    spark: SparkSession,
    folder: str,
    func: Callable[[Shard, int], Iterable[Columns]],
    schema: str,
):
    """Call ``func`` with each shard and its global start position."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield from func(Shard.read(entry["file"]), entry["start"])

    shards = read_manifest(spark, folder).select("file", "start")
    return map_batches(
        shards.repartition(get_task_count(spark)), process_partition, schema
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all shards into ``doc_id, start, n_tokens, token_ids``, with token ids packed as little-endian uint32."""

    def decode_shard(shard: Shard, start: int) -> Iterator[Columns]:
        ids = shard.alphabet.astype("<u4")[shard.matrix.decode()]
        yield {
            "doc_id": shard.doc_ids,
            "start": start + shard.offsets[:-1],
            "n_tokens": np.diff(shard.offsets),
            "token_ids": to_binary_array(ids, shard.offsets),
        }

    return _map_shards(
        spark,
        folder,
        decode_shard,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def count_tokens(spark: SparkSession, folder: str, token_ids: list[int]) -> DataFrame:
    """Return ``token_id, occurrences`` for each id found. Each id costs two rank queries per plane per shard."""

    def count_in_shard(shard: Shard, _: int) -> Iterator[Columns]:
        symbols = shard.symbols(token_ids)
        yield {
            "token_id": shard.alphabet[symbols],
            "count": [shard.matrix.count(symbol) for symbol in symbols],
        }

    counts = _map_shards(spark, folder, count_in_shard, "token_id bigint, count bigint")
    return counts.groupBy("token_id").agg(F.sum("count").alias("occurrences"))


def find_tokens(spark: SparkSession, folder: str, token_ids: list[int]) -> DataFrame:
    """Return ``position, token_id, doc_id, offset`` for every occurrence. Each costs one select query per plane."""

    def find_in_shard(shard: Shard, start: int) -> Iterator[Columns]:
        for symbol in shard.symbols(token_ids):
            positions = shard.matrix.occurrences(symbol)
            token_id = np.full(len(positions), shard.alphabet[symbol])
            yield {
                "position": start + positions,
                "token_id": token_id,
                **shard.locate(positions),
            }

    return _map_shards(
        spark,
        folder,
        find_in_shard,
        "position bigint, token_id bigint, doc_id bigint, offset bigint",
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``position, token_id, doc_id, offset`` for each global ``position``, unless it is null or out of range."""

    def lookup_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            run_offsets = find_run_offsets(batch["start"].to_numpy()).tolist()
            for rows in (
                batch[start:stop] for start, stop in zip(run_offsets, run_offsets[1:])
            ):
                shard = Shard.read(rows["file"][0].as_py())
                local_pos = pc.subtract(rows["position"], rows["start"])
                token_id = shard.alphabet[shard.matrix.access(local_pos.to_numpy())]
                yield {
                    "position": rows["position"],
                    "token_id": token_id,
                    **shard.locate(local_pos.to_numpy()),
                }

    # Bin the positions to turn the range join into an equi-join. Each shard overlaps only a few bins.
    bins_sql = f"explode(sequence(start div {SHARD_TOKENS}, (start + n_tokens - 1) div {SHARD_TOKENS})) AS stretch"
    shards = read_manifest(positions.sparkSession, folder).selectExpr(
        "file", "start", "n_tokens", bins_sql
    )
    binned_positions = positions.selectExpr(
        "bigint(position) AS position", f"position div {SHARD_TOKENS} AS stretch"
    )
    candidates = skew_join(
        binned_positions, shards, "stretch", "inner", row_id="position"
    )
    matched = candidates.filter(
        "position >= start AND position < start + n_tokens"
    ).sortWithinPartitions("start")
    return map_batches(
        matched,
        lookup_partition,
        "position bigint, token_id bigint, doc_id bigint, offset bigint",
    )
