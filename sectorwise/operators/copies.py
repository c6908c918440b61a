"""Vector deduplication. Many names share a vector, so expensive operations run once per distinct vector."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from sectorwise.operators.skew import skew_join
from sectorwise.runtime import materialize


def fingerprint(vector_col: str = "vector") -> Column:
    """Return a 128-bit hash key for ``vector_col``, or null if the vector is null."""
    hash_parts_sql = (
        f"hex(xxhash64(0, {vector_col})), ':', hex(xxhash64(1, {vector_col}))"
    )
    return expr(f"if({vector_col} IS NULL, NULL, concat({hash_parts_sql}))")


def limit_duplicate_vectors(
    training_df: DataFrame, k: int, *partition_cols: str
) -> DataFrame:
    """Keep the ``k`` rows with the highest ``row_id`` per vector and ``partition_cols``.

    Ties are broken by highest ``row_id``, so the dropped duplicates can never be neighbours. Spark also applies
    the limit before the shuffle, so heavily duplicated names do not cause task skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(fingerprint(), *partition_cols).orderBy(desc("row_id"))
    )
    return (
        training_df.withColumn("_copy_no", row_number)
        .filter(f"_copy_no <= {k}")
        .drop("_copy_no")
    )


def deduplicate_queries(
    queries_df: DataFrame, persist_fn: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``vector`` replaced by the join key ``_query``, and the persisted distinct vectors."""
    keyed_df = materialize(
        queries_df.withColumns(
            {"_query": fingerprint(), "_row": monotonically_increasing_id()}
        )
    )
    distinct_df = (
        keyed_df.filter("_query IS NOT NULL")
        .select("_query", "vector")
        .dropDuplicates(["_query"])
    )
    return keyed_df.drop("vector"), persist_fn(distinct_df)


def join_query_results(keyed_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join per-vector results back to the keyed rows from :func:`deduplicate_queries`."""
    return skew_join(keyed_df, results_df, "_query", row_id="_row").drop(
        "_query", "_row"
    )
