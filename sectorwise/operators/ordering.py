"""Row numbers and running aggregates that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    count_if,
    expr,
    monotonically_increasing_id,
)

from sectorwise.functions.expressions import array_literal_sql
from sectorwise.runtime import estimate_size_bytes, materialize

# A chunk is a range of 2**CHUNK_BITS consecutive ids. Ids are unique, so this bounds the rows per chunk.
CHUNK_BITS = 14
# A table up to this size fits in one task, even if all its rows have the same key.
MAX_WINDOW_BYTES = 8 * 2**20

# monotonically_increasing_id() stores the partition id in the high bits and the row offset in the low 33 bits.
_PARTITION_ID_SQL = "int(shiftright(_slot, 33))"
_PARTITION_OFFSET_SQL = f"_slot % {2**33}"


def chunk_sql(id_col: str) -> str:
    return f"shiftright({id_col}, {CHUNK_BITS})"


def _sort_with_monotonic_ids(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows into range partitions and materialize them with a monotonically increasing id, ``_slot``."""
    return materialize(
        rows.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )


def _compute_partition_offsets(sorted_df: DataFrame) -> tuple[Column, int]:
    """Return a column with the row count of all preceding partitions, and the total. Collects one count per partition."""
    sizes = dict(sorted_df.groupBy(expr(_PARTITION_ID_SQL)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    return (
        expr(
            f"{array_literal_sql(offsets, 'bigint')}[least({_PARTITION_ID_SQL}, {len(offsets) - 1})]"
        ),
        offsets[-1],
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Number rows consecutively from 0; return them and their count. ``order_by`` must define a total order."""
    sorted_df = _sort_with_monotonic_ids(rows, order_by)
    offset, row_count = _compute_partition_offsets(sorted_df)
    return (
        sorted_df.withColumn(name, offset + expr(_PARTITION_OFFSET_SQL)).drop("_slot"),
        row_count,
    )


def with_running_count(
    rows: DataFrame, order_by: Sequence[Column | str], condition: Column, name: str
) -> DataFrame:
    """Add the number of preceding rows that satisfy ``condition``. ``order_by`` must define a total order."""
    sorted_df = _sort_with_monotonic_ids(rows, order_by)
    offset, _ = _compute_partition_offsets(sorted_df.filter(condition))
    preceding = (
        Window.partitionBy(expr(_PARTITION_ID_SQL))
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sorted_df.withColumn(
        name, offset + count_if(condition).over(preceding)
    ).drop("_slot")


def with_preceding_aggregates(
    rows: DataFrame, key: Sequence[str], order_by: str, **aggs: tuple[Callable, str]
) -> DataFrame:
    """Add aggregates over preceding rows with the same ``key``, e.g. ``before=(F.sum, "size")``; null for the first row.

    Each aggregate must be able to merge its own partial results: sum, min or max. Large inputs are split into
    range partitions of about equal size, regardless of skew. The per-key window processes only one partial
    aggregate per partition and key. Its result is prepended to the partition as a seed row that carries the
    aggregate of all preceding partitions.
    """

    def aggregate_preceding(df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {name: agg_fn(name).over(preceding) for name, (agg_fn, _) in aggs.items()}
        )

    input_cols = {name: expr(value_sql) for name, (_, value_sql) in aggs.items()}
    if key and estimate_size_bytes(rows) <= MAX_WINDOW_BYTES:
        return aggregate_preceding(
            rows.withColumns(input_cols), Window.partitionBy(*key).orderBy(order_by)
        )
    sorted_df = _sort_with_monotonic_ids(rows, [*key, order_by]).withColumns(
        {"_range": expr(_PARTITION_ID_SQL), **input_cols}
    )
    partial_aggs = sorted_df.groupBy(*key, "_range").agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()]
    )
    seed_rows = aggregate_preceding(
        partial_aggs, Window.partitionBy(*key).orderBy("_range")
    )
    seeded = sorted_df.unionByName(seed_rows, allowMissingColumns=True)
    aggregated = aggregate_preceding(
        seeded, Window.partitionBy(*key, "_range").orderBy(asc_nulls_first("_slot"))
    )
    return aggregated.filter("_slot IS NOT NULL").drop("_slot", "_range")


def with_row_number_by_key(
    rows: DataFrame, key: str, id_col: str, name: str
) -> DataFrame:
    """Number the rows of each non-null ``key`` from 1, ordered by ``id_col``, which must be unique."""
    numbered = with_preceding_aggregates(
        rows.dropna(subset=[key]), [key], id_col, **{name: (F.sum, "1L")}
    )
    return numbered.select(
        key, *rows.drop(key).columns, expr(f"coalesce({name}, 0) + 1 AS {name}")
    )
