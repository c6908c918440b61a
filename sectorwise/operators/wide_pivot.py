"""Pivot the codings into a wide table with one column per distinct level."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    min_by,
    posexplode,
)

from sectorwise.runtime import stage

# More distinct levels than this indicates free text in the level field.
MAX_LEVELS = 1000
# The column metadata key that stores the original level name. Parquet files preserve this metadata.
LEVEL = "category_level"


def column_names(levels: Sequence[str]) -> list[str]:
    """Sanitize the levels into portable column names that are unique, ignoring case."""
    names, seen = [], {"oid"}
    for level in levels:
        name = base_name = (
            re.sub(r"\W+", "_", level, flags=re.ASCII).strip("_")[:100] or "level"
        )
        suffix = 1
        while name.lower() in seen:
            name = f"{base_name}_{(suffix := suffix + 1)}"
        names.append(name)
        seen.add(name.lower())
    return names


def pivot_levels(codings: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Pivot to one row per oid and one column per level, in code point order, using the first coding even if uncoded.

    Oids and levels whose first codings are all null are dropped. Raises ``ValueError`` above ``max_levels`` levels.
    """
    grouped = codings.dropna(subset=["oid", "category_level"]).groupBy(
        "oid", "category_level"
    )
    first_codings = stage(
        grouped.agg(min_by("category", "row_id").alias("category")).dropna()
    )
    levels = sorted(
        level
        for (level,) in first_codings.select("category_level")
        .distinct()
        .take(max_levels + 1)
    )
    if len(levels) > max_levels:
        raise ValueError(
            f"the codings have over {max_levels} levels, such as {[level[:40] for level in levels[:5]]}"
        )

    # When sanitized names collide, the shortest level gets the name without a suffix.
    levels_by_length = sorted(levels, key=len)
    names = dict(zip(levels_by_length, column_names(levels_by_length)))
    numbered = first_codings.withColumn(
        "number", array_position(lit(levels).cast("array<string>"), col(LEVEL))
    )
    wide = (
        numbered.groupBy("oid")
        .pivot("number", list(range(len(levels) + 1)))
        .agg(F.max("category"))
    )
    columns = [
        col(str(n)).alias(names[level], metadata={LEVEL: level})
        for n, level in enumerate(levels, 1)
    ]
    return wide.select("oid", *columns)


def unpivot_levels(wide: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`pivot_levels` to ``oid, category_level, column_no, category``, keeping nulls."""
    columns = [column for column in wide.schema if LEVEL in column.metadata]
    levels = lit([column.metadata[LEVEL] for column in columns]).cast("array<string>")
    values = array(*[column.name for column in columns]).cast("array<string>")
    exploded = wide.select("oid", posexplode(values).alias("pos", "category"))
    return exploded.withColumn(LEVEL, get(levels, "pos")).selectExpr(
        "oid", LEVEL, "pos + 1 AS column_no", "category"
    )
