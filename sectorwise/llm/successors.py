"""Pair each document with its successor, using a single shuffle and no unpartitioned window."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    from_json,
    get,
    lead,
    lit,
    sequence,
    when,
)

from sectorwise.functions.expressions import array_literal_sql, evaluate_once
from sectorwise.llm.corpus import doc_key
from sectorwise.runtime import stage, get_task_count

RANGE_BYTES = 1 << 18
# Caps the list of range boundaries embedded in the query plan. Beyond this, ranges grow and their sort may spill.
MAX_RANGES = 1 << 19
# Ranges are hash-partitioned across tasks, so use several per task to balance the load.
RANGES_PER_TASK = 32

# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 64


def _sample_range_boundaries(docs: DataFrame) -> tuple[list[dict], int]:
    """Return the start key of each range and the task count, both based on the measured text size in bytes.

    Sampling is weighted by document size, so ranges hold fewer rows where long texts are clustered.
    """
    keys_df = stage(
        docs.select(
            doc_key(), expr(f"ifnull(octet_length(text), 0) + {_ROW_BYTES}L AS size")
        )
    )
    total_bytes = keys_df.agg(F.sum("size")).first()[0] or 0
    n_tasks = max(
        total_bytes // (RANGE_BYTES * RANGES_PER_TASK),
        get_task_count(docs.sparkSession),
    )
    sampling_key = expr(
        f"-ln((shiftrightunsigned(xxhash64(doc), 11) + 1) / {2**53}D) / size"
    )
    sampled_df = (
        keys_df.orderBy(sampling_key)
        .limit(min(n_tasks * RANGES_PER_TASK, MAX_RANGES))
        .select("doc")
    )
    boundaries_df = (
        sampled_df.union(keys_df.agg(F.min("doc"))).dropna().distinct().orderBy("doc")
    )
    return boundaries_df.toArrow()["doc"].to_pylist(), min(n_tasks, MAX_RANGES)


def with_successor(docs: DataFrame, *columns: str) -> DataFrame:
    """Add the next document's ``columns`` as ``next_<column>``, in ascending ``doc_id`` order with wraparound.

    Null ids sort first, and rows with the same id are ordered by text hash. A single row is its own successor, and
    empty input returns no rows. Sampled document keys split the sort order into ranges of bounded size. The first
    document of each range is also copied to the end of the previous range.
    """
    boundaries, n_tasks = _sample_range_boundaries(docs)
    boundaries_col = from_json(
        lit(json.dumps(boundaries)), "array<struct<doc_id: bigint, text_hash: bigint>>"
    )
    search_steps = expr(
        array_literal_sql(
            (1 << bit for bit in reversed(range(len(boundaries).bit_length()))), "int"
        )
    )
    range_idx = aggregate(
        search_steps,
        lit(0),
        lambda idx, step: when(
            get(boundaries_col, idx + step) <= col("_doc"), idx + step
        ).otherwise(idx),
    )
    is_range_start = col("_doc").eqNullSafe(get(boundaries_col, col("_own")))
    partitioned_df = (
        docs.withColumn("_doc", evaluate_once(doc_key()))
        .withColumn("_own", range_idx)
        .withColumn("_is_guest", explode(sequence(lit(0), is_range_start.cast("int"))))
        .withColumn(
            "_range", expr(f"pmod(_own - _is_guest, {max(len(boundaries), 1)})")
        )
        .repartition(n_tasks, "_range")
    )
    range_window = Window.partitionBy("_range").orderBy("_is_guest", "_doc")
    lead_columns = {f"next_{name}": lead(name).over(range_window) for name in columns}
    return (
        partitioned_df.withColumns(lead_columns)
        .filter("_is_guest = 0")
        .drop("_doc", "_own", "_is_guest", "_range")
    )
