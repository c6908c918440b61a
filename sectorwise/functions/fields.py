"""Decode the lines of a raw extract and parse its records into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, expr, lit

from sectorwise.functions.expressions import is_in_sql

# Strings treated as null in tab-separated files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A quoted, unquoted or empty field. Possessive quantifiers keep matching linear on very long records.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^"\t][^\t]*+|'


def has_invalid_bytes(line: str) -> Column:
    return expr(f"NOT is_valid_utf8(CAST({line} AS string))")


def decode_line(line: str) -> Column:
    """Decode a line as UTF-8, removing invalid bytes, carriage returns and line feeds."""
    text = rf"replace(CAST({line} AS string), '\n', '\r')"
    # Invalid bytes become U+FFFD and are dropped. A line feed placeholder protects any U+FFFD already in the input.
    repaired = (
        rf"replace(make_valid_utf8(replace({text}, '\ufffd', '\n')), '\ufffd', '')"
    )
    return expr(rf"replace(replace({repaired}, '\r', ''), '\n', '\ufffd')")


def is_record_start(text: str) -> Column:
    """True if a decoded line starts with an id: Unicode digits followed by a tab."""
    return text.rlike(r"^\p{Nd}++\t")


def format_continuation(text: str) -> Column:
    """Trim a continuation line and prefix it with a space, ready to append to the current record."""
    return concat(lit(" "), btrim(text, lit(WHITE_SPACE)))


def parse_fields(record: str) -> Column:
    """Parse a TSV record into unquoted fields, converting null markers to null. Return null on malformed quoting."""
    terminated = rf"concat({record}, '\t')"
    unquoted = """if(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    fields = rf"""CASE WHEN NOT contains({record}, '"') THEN split({record}, '\t')
                      WHEN {terminated} RLIKE r'^(?:(?:{_FIELD_PATTERN})\t)*+\z'
                      THEN transform(regexp_extract_all({terminated}, r'({_FIELD_PATTERN})\t', 1), raw -> {unquoted}) END"""
    return expr(f"transform({fields}, text -> {null_if_marker_sql('text')})")


def null_if_marker_sql(text: str) -> str:
    return f"if({is_in_sql(text, NULL_MARKERS)}, NULL, {text})"


def parse_id_sql(text: str) -> str:
    """Parse ``text`` as a 64-bit integer (ASCII digits with an optional sign), or return null if it is invalid."""
    return rf"try_cast(regexp_extract({text}, r'^[+-]?[0-9]++\z', 0) AS bigint)"
