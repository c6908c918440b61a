"""Helpers for running vectorized Arrow functions in Spark tasks, and for file I/O within those tasks."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorwise.llm.chunks import CHUNK_BYTES, Chunk, iter_chunks
from sectorwise.sources.task_files import locate

# A batch of output rows, mapping each column name to a list, NumPy array or Arrow array.
Columns = dict[str, Any]
Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_FILE_BUFFER_BYTES = 1 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows means tens of megabytes of text, and the JVM and Python each hold several copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition."""
    configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``keys``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: pa.Table.from_pydict(func(left, right), arrow_schema),
        schema,
    )


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Chunk]]:
    """Split a partition's ``text`` column into chunks and yield ``(rows, chunk)`` pairs."""
    for batch in batches:
        for row_slice, chunk in iter_chunks(batch["text"], chunk_bytes):
            yield batch[row_slice], chunk


def rows_to_columns(rows: Sequence[dict[str, Any]]) -> Columns:
    """Convert a non-empty sequence of rows to a dict of columns."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def get_partition_id() -> int:
    return TaskContext.get().partitionId()


def create_file(directory_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file in a shared directory and return its name and output stream.

    The name is unique to this task attempt. The task reports it in its output, and only files listed in Spark's
    committed result are used, so failed or retried attempts cannot corrupt or duplicate data.
    """
    fs, path = locate(directory_uri)
    fs.create_dir(path)
    name = f"{get_partition_id():05d}-{uuid.uuid4().hex}{suffix}"
    return name, fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=_FILE_BUFFER_BYTES
    )


def open_file(uri: str) -> io.BufferedReader:
    fs, path = locate(uri)
    return io.BufferedReader(fs.open_input_file(path), _FILE_BUFFER_BYTES)
