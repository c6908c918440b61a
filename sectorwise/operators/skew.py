"""Lookup joins that handle data skew by salting hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr

from sectorwise.runtime import estimate_size_bytes

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SALT = 50_000
# Caps the number of hot keys collected and broadcast. Any key beyond the cap holds at most 0.01% of the rows.
MAX_HOT_KEYS = 10_000

_SMALL_ROW_BYTES = 20


def _will_be_broadcast(lookup: DataFrame) -> bool:
    sql_conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(lookup) <= sql_conf.autoBroadcastJoinThreshold()


def _find_hot_keys(
    key_counts: DataFrame, key: str, rows_per_salt: int
) -> DataFrame | None:
    """Return the keys whose row ``count`` requires multiple salt buckets (``_parts``), or None if there are none."""
    salt_counts = key_counts.selectExpr(key, f"ceil(count / {rows_per_salt}) AS _parts")
    hot_keys = (
        salt_counts.filter("_parts > 1")
        .orderBy(desc("_parts"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        broadcast(key_counts.sparkSession.createDataFrame(hot_keys))
        if len(hot_keys)
        else None
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    row_id: str = "row_id",
) -> DataFrame:
    """Return ``rows.join(lookup, key, how)`` for an inner, left, semi or anti join, salting the hot keys.

    Unless ``rows`` is small or Spark can broadcast the lookup, keys are counted eagerly in a pass over ``rows``, which
    should therefore be materialized. The rows of a hot key are then salted by a hash of ``row_id``, and only that key's
    lookup rows are replicated to each salt bucket. Null keys never match and are just spread across partitions.
    Adaptive query execution (AQE) is not enough: it splits a skewed partition only if neither side aggregates on the
    join key first, and most lookups here do.
    """
    if estimate_size_bytes(
        rows
    ) <= ROWS_PER_SALT * _SMALL_ROW_BYTES or _will_be_broadcast(lookup):
        return rows.join(lookup, key, how)
    return salted_join(rows, lookup, key, how, row_id, rows.groupBy(key).count())


def skew_join_many_to_many(
    rows: DataFrame, right: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Inner join two materialized tables on a many-to-many key, salting each key by its output row count."""
    right_counts = right.groupBy(key).agg(count("*").alias("_matches"))
    joined_counts = rows.groupBy(key).count().join(right_counts, key)
    output_counts = joined_counts.selectExpr(
        key, f"count * least(_matches, {ROWS_PER_SALT}) AS count"
    )
    return salted_join(rows, right, key, "inner", row_id, output_counts)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    row_id: str,
    key_counts: DataFrame,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join like :func:`skew_join`, using the precomputed row ``count`` per key in ``key_counts``."""
    if (
        hot_keys := _find_hot_keys(key_counts, key, rows_per_salt or ROWS_PER_SALT)
    ) is None:
        return rows.join(lookup, key, how)
    salt_sql = f"if({key} IS NULL, xxhash64({row_id}), pmod(xxhash64({row_id}), coalesce(_parts, 1)))"
    explode_salts_sql = "explode(sequence(0L, coalesce(_parts, 1) - 1))"
    salted_rows = rows.join(hot_keys, key, "left").withColumn("_salt", expr(salt_sql))
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", expr(explode_salts_sql)
    )
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt", "_parts")
