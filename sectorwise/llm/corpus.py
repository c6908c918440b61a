"""Corpus table schemas, document keys and join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr, struct, xxhash64

from sectorwise.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
NUM_FOLDS = 5

# Maximum number of 64-bit words in the bitset that filters documents before a shuffle, regardless of corpus size.
SIEVE_WORDS = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join_path(data_dir, f"{name}.parquet")
    )


def assign_fold() -> Column:
    """Return a document's holdout fold, from 0 to 4: the CRC-32 of its ``doc_id`` as a string, modulo 5."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS


def select_text_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        expr("bigint(doc_id) AS doc_id"), expr("string(text) AS text"), *extra_cols
    )


def text_hash() -> Column:
    """Hash ``text``. Together with ``doc_id``, this identifies a document even if ids are null or duplicated."""
    return xxhash64("text").alias("text_hash")


def doc_key() -> Column:
    """Build the ``doc`` struct, the join key that narrow tables use to reference a document."""
    return struct(expr("bigint(doc_id) AS doc_id"), text_hash()).alias("doc")


def prefiltered_join(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``doc`` to a materialized table that matches few documents, avoiding a shuffle for most of the rest.

    The lookup keys are hashed into a fixed-size broadcast bitset (a Bloom filter with one hash function). A document
    whose bit is not set cannot have a match.
    """
    word_index = f"pmod(shiftright(xxhash64(doc), 6), {SIEVE_WORDS})"
    bit_mask = "shiftleft(1L, int(xxhash64(doc) & 63))"
    bitset_df = broadcast(
        lookup_df.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    might_match = expr(f"_word = {word_index} AND _bits & {bit_mask} != 0")
    joined_df = docs.join(bitset_df, might_match, "left_semi").join(
        lookup_df.hint("merge"), "doc", how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        docs.join(bitset_df, might_match, "left_anti"), allowMissingColumns=True
    )


def join_documents(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Apply :func:`prefiltered_join` to documents that have no ``doc`` key yet and may have arbitrary column names."""
    joined_df = prefiltered_join(
        docs.select(doc_key(), struct("*").alias("_row")), lookup_df, how
    )
    return joined_df.select("_row.*", *joined_df.drop("doc", "_row").columns)
