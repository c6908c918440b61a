"""Explicit schemas and readers for the stored Parquet tables, and the writer for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwise.sources import files

RAW_LINES_SCHEMA = "line_id bigint, file_name string, line binary"
PROCESSED_SCHEMA = (
    "row_id bigint, oid bigint, name_org string, oc_id bigint, business string, grp string, industry string, "
    "name_concept string, acronym string, canon_oid bigint"
)

# Timestamps are stored without a time zone and represent UTC.
SCHEMAS = {
    "raw_org_lines": RAW_LINES_SCHEMA,
    "raw_category_lines": RAW_LINES_SCHEMA,
    "raw_concept_lines": RAW_LINES_SCHEMA,
    "organizations": (
        "row_id bigint, oid bigint, name string, city string, state string, type string, "
        "last_touched string, analysis_flag string, last_touched_ts timestamp_ntz, source string, "
        "verified string, oc_id bigint, org_type string"
    ),
    "org_categories": (
        "row_id bigint, oid bigint, category_level string, category string, source string, "
        "last_touched timestamp_ntz"
    ),
    "org_concepts": (
        "row_id bigint, oc_id bigint, name string, acronym string, canon_oid bigint, state string, "
        "ghost1 string, validated string, ghost2 string, merged_into bigint, to_be_deleted string, "
        "last_touched timestamp_ntz, ghost3 string"
    ),
    "labeled_orgs": PROCESSED_SCHEMA,
    "holdout_orgs": PROCESSED_SCHEMA,
    "name_requests": "request_id bigint, sent_at timestamp_ntz, body string",
    "reviewed_guesses": (
        "review_id bigint, reviewed_at timestamp_ntz, model string, business string, grp string, "
        "industry string, guess_business string, guess_grp string, guess_industry string, confidence double"
    ),
    "stop_words": "word string",
}

# Larger than any language's vocabulary, but still only a few megabytes.
MAX_STOP_WORDS = 1_000_000


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, files.join_path(data_dir, f"{name}.parquet"), name)


def read_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually labeled organizations used for training."""
    return read_table(spark, data_dir, "labeled_orgs")


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually labeled organizations held out for prediction and evaluation."""
    return read_table(spark, data_dir, "holdout_orgs")


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def collect_stop_words(stop_words_df: DataFrame) -> tuple[str, ...]:
    """Collect stop words to the driver. They are inlined into an expression, so an oversized list is rejected."""
    rows = stop_words_df.select("word").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop word list may hold at most {MAX_STOP_WORDS} words")
    return tuple(sorted(row.word for row in rows if row.word))


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def write_output(df: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Write a job's output to ``<folder>/<name>``, overwriting any previous output, and read it back."""
    path = files.join_path(folder, name)
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join_path(folder, name))
