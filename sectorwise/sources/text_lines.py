"""A Spark data source that reads the physical lines of text files as raw bytes with their byte offsets.

Spark's text reader exposes neither offsets nor line endings, so numbering its lines requires materializing them.
This source identifies a line by its byte offset, which each task can compute independently. A split yields the
lines that start within it, reading past its boundary to finish the last one.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sectorwise.sources.task_files import locate

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LINE_BYTES = 256 * 2**20
# Compressed files are not splittable. Their offsets refer to the decompressed bytes.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
UNSUPPORTED_COMPRESSION_SUFFIXES = (".deflate", ".lz4", ".snappy", ".xz", ".zip")

# Well-formed multibyte UTF-8 sequences, from table 3-7 of the Unicode standard.
_UTF8_MULTIBYTE_CHAR = (
    rb"(?:[\xc2-\xdf]|\xe0[\xa0-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]|\xed[\x80-\x9f]"
    rb"|(?:\xf0[\x90-\xbf]|[\xf1-\xf3][\x80-\xbf]|\xf4[\x80-\x8f])[\x80-\xbf])[\x80-\xbf]"
)
_UNIVERSAL_NEWLINE = re.compile(
    rb"(\n|\r(?:(?:(?!%s)[\x80-\xff])*\n)?)" % _UTF8_MULTIBYTE_CHAR
)
_LINE_FEED = re.compile(rb"(\n)")
_LINE_ENDING_NAMES = {b"\n": "LF", b"\r": "CR", b"": "none"}
_BLOCK_BYTES = 2**22
_LEAST_BLOCK_BYTES = 2**14
_MIN_SPLIT_BYTES = 2**20


def read_split_lines(
    stream: BinaryIO, start: int, stop: float, universal: bool
) -> Iterator[dict[str, pa.Array]]:
    """Yield batches of lines starting in ``[start, stop)``. The stream must be positioned at ``max(start - 1, 0)``."""
    position = max(start - 1, 0)
    buffer = b""
    is_eof = False
    while position < stop and not is_eof:
        if len(buffer) > MAX_LINE_BYTES:
            raise ValueError(
                f"no line ends within {MAX_LINE_BYTES} bytes from offset {position}"
            )
        block = stream.read(
            max(min(_BLOCK_BYTES, stop - position), _LEAST_BLOCK_BYTES, len(buffer))
        )
        parts = (_UNIVERSAL_NEWLINE if universal else _LINE_FEED).split(buffer + block)
        is_eof = not block
        if not is_eof:
            # Buffer the last complete line too, because its CR may be part of a CRLF that spans two blocks.
            parts, buffer = parts[:-3], b"".join(parts[-3:])
        elif parts[-1].decode(errors="ignore") if universal else parts[-1]:
            parts.append(b"")
        else:
            parts.pop()

        lines = pa.array(parts[::2], pa.binary())
        endings = pa.array(parts[1::2], pa.binary())
        sizes = (
            pc.add(pc.binary_length(lines), pc.binary_length(endings))
            .to_numpy()
            .astype(np.int64)
        )
        offsets = position + np.cumsum(sizes) - sizes
        position = position + int(sizes.sum())
        in_split = slice(*offsets.searchsorted([start, stop]))
        indices = pc.index_in(
            endings[in_split], pa.array(list(_LINE_ENDING_NAMES))
        ).fill_null(len(_LINE_ENDING_NAMES))
        ending_names = pa.array([*_LINE_ENDING_NAMES.values(), "CRLF"]).take(indices)
        yield {
            "offset": pa.array(offsets[in_split]),
            "line": lines[in_split],
            "line_end": ending_names,
        }


class _TextLinesReader(DataSourceReader):
    def __init__(self, options):
        self.files = json.loads(options["files"])
        self.split_bytes = int(options["split_bytes"])
        self.universal = options["universal"] == "true"

    def partitions(self) -> list[InputPartition]:
        """Plan input partitions by splitting large files and packing small files together."""
        partitions = [InputPartition([])]
        remaining_bytes = self.split_bytes
        for file_no, (uri, size) in enumerate(self.files):
            codec = CODECS.get(uri.rpartition(".")[2])
            for start in range(0, size, max(size, 1) if codec else self.split_bytes):
                if remaining_bytes <= 0:
                    partitions.append(InputPartition([]))
                    remaining_bytes = self.split_bytes
                stop = float("inf") if codec else min(start + self.split_bytes, size)
                partitions[-1].value.append((file_no, uri, codec, start, stop))
                remaining_bytes -= max(min(stop, size) - start, _LEAST_BLOCK_BYTES)
        return partitions

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for file_no, uri, codec, start, stop in partition.value:
            fs, path = locate(uri)
            with (
                fs.open_input_stream(path, codec) if codec else fs.open_input_file(path)
            ) as stream:
                if start:
                    stream.seek(start - 1)
                for batch in read_split_lines(stream, start, stop, self.universal):
                    yield pa.record_batch(
                        {
                            "file_no": np.full(len(batch["line"]), file_no, np.int32),
                            **batch,
                        }
                    )


class TextLinesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "text_lines"

    def schema(self) -> str:
        return "file_no int, offset bigint, line binary, line_end string"

    def reader(self, schema) -> DataSourceReader:
        return _TextLinesReader(self.options)


def read_lines(
    spark: SparkSession, files: Sequence[tuple[str, int]], universal: bool = False
) -> DataFrame:
    """Read files given as ``(uri, size)`` into ``file_no`` (zero-based), ``offset``, ``line`` and ``line_end``.

    Lines are terminated by LF. A non-empty, unterminated final line has ``line_end`` 'none'. With ``universal``,
    CR and CRLF also terminate lines, and line endings are detected as if invalid UTF-8 had been removed first.
    """
    if unsupported_uris := [
        uri for uri, _ in files if uri.endswith(UNSUPPORTED_COMPRESSION_SUFFIXES)
    ]:
        raise ValueError(
            f"cannot unpack {unsupported_uris}; deliver plain text, or one of {list(CODECS)}"
        )
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(TextLinesDataSource.name())
    ):
        spark.dataSource.register(TextLinesDataSource)
    bytes_per_core = (
        sum(size for _, size in files) // spark.sparkContext.defaultParallelism
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = min(max(bytes_per_core, _MIN_SPLIT_BYTES), max_partition_bytes)
    reader = spark.read.options(
        files=json.dumps(files), split_bytes=split_bytes, universal=universal
    )
    return reader.format(TextLinesDataSource.name()).load()
