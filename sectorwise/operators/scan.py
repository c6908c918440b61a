"""Parse repaired records into their extract's schema, and give a rejection reason for each invalid record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwise.functions.expressions import evaluate_once
from sectorwise.functions.fields import parse_fields, parse_id_sql
from sectorwise.sources.extracts import EXTRACTS, Extract

_FIELD_COUNT_SQL = f"CASE kind {' '.join(f'WHEN {extract.kind!r} THEN {len(extract.fields)}' for extract in EXTRACTS)} END"


def _has_bad_id_sql(extract: Extract) -> str:
    id_exprs = [
        f"get(fields, {extract.fields.index(name)})" for name in extract.id_fields
    ]
    is_invalid_sql = " OR ".join(
        f"({expr} IS NOT NULL AND {parse_id_sql(expr)} IS NULL)" for expr in id_exprs
    )
    return f"(kind = '{extract.kind}' AND ({is_invalid_sql}))"


def check_records(records: DataFrame) -> DataFrame:
    """Add each record's parsed ``fields`` and its first rejection ``reason``, which is null for valid records."""
    reason_sql = f"""CASE WHEN is_orphan THEN 'orphan'
                      WHEN fields IS NULL THEN 'quoting'
                      WHEN size(fields) > {_FIELD_COUNT_SQL} THEN 'too_many_fields'
                      WHEN {" OR ".join(map(_has_bad_id_sql, EXTRACTS))} THEN 'bad_id' END"""
    return records.withColumn(
        "fields", evaluate_once(parse_fields("record_text"))
    ).withColumn("reason", F.expr(reason_sql))


def get_valid_records(checked_df: DataFrame, extract: Extract) -> DataFrame:
    """Return one extract's valid records: ``record_id`` and its columns, with ids as bigint and the rest as strings."""

    def column_sql(position: int, name: str) -> str:
        field_sql = f"get(fields, {position})"
        return (
            f"try_cast({field_sql} AS bigint) AS {name}"
            if name in extract.id_fields
            else f"{field_sql} AS {name}"
        )

    columns = [
        column_sql(position, name) for position, name in enumerate(extract.fields)
    ]
    return checked_df.filter(f"kind = '{extract.kind}' AND reason IS NULL").selectExpr(
        "record_id", *columns
    )


def get_rejected_records(checked_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their rejection reasons."""
    return checked_df.filter("reason IS NOT NULL").select(
        "kind", "record_id", "file_name", "reason", "record_text"
    )


def build_load_report(checked_df: DataFrame) -> DataFrame:
    """Summarize line counts, record counts and validation results per file."""
    return checked_df.groupBy("kind", "file_name").agg(
        F.expr("sum(line_count) AS line_count"),
        F.expr("sum(invalid_lines) AS invalid_utf8_lines"),
        F.expr("count(*) AS record_count"),
        F.expr("count_if(line_count > 1) AS joined_records"),
        F.expr("count_if(reason IS NULL) AS accepted"),
        F.expr("count(reason) AS rejected"),
        F.expr(
            f"count_if(reason IS NULL AND size(fields) < {_FIELD_COUNT_SQL}) AS padded"
        ),
    )
