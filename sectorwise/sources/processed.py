"""Read and write the processed table as TSV, with a header and the row index as the first column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwise.functions.fields import null_if_marker_sql
from sectorwise.sources import files
from sectorwise.sources.tables import PROCESSED_SCHEMA

TEXT_EXPORT = "processed.tsv"
COLUMN_TYPES = dict(column.split() for column in PROCESSED_SCHEMA.split(", "))

# Files with quoted line breaks are not splittable on read, so cap the rows per file instead.
ROWS_PER_FILE = 1_000_000

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_processed_text(processed_df: DataFrame, folder: str) -> str:
    """Export the table to ``<folder>/processed.tsv``, in place of an earlier export, and return that path."""
    path = files.join_path(folder, TEXT_EXPORT)
    writer = processed_df.select(*COLUMN_TYPES).write.mode("overwrite")
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **_TSV_OPTIONS).csv(path)
    return path


def read_processed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV export by column position. Null markers become null, and a malformed row fails the read.

    Tools that store nullable integers as floats write ids such as ``17.0``; these are also parsed as integers.
    """
    string_schema = ", ".join(f"{name} string" for name in COLUMN_TYPES)
    raw_df = (
        spark.read.schema(string_schema)
        .options(multiLine=True, mode="FAILFAST", **_TSV_OPTIONS)
        .csv(str(path))
    )

    def build_column_sql(name: str) -> str:
        expr = null_if_marker_sql(name)
        if COLUMN_TYPES[name] == "bigint":
            expr = rf"CAST(regexp_replace({expr}, r'\.0+$', '') AS bigint)"
        return f"{expr} AS {name}"

    return raw_df.selectExpr(*map(build_column_sql, COLUMN_TYPES))


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed table as TSV if ``path`` ends in ``.tsv``, otherwise as Parquet."""
    if str(path).rstrip("/").endswith(".tsv"):
        return read_processed_text(spark, path)
    return spark.read.schema(PROCESSED_SCHEMA).parquet(str(path))
