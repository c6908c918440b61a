"""Sentence- and rule-based license detection (German, Manabe and Inoue, ASE 2010) as a single Spark SQL projection.

Each text is split into sentences, and licensing-related sentences are normalized and mapped to known sentence IDs.
Ordered rules then rewrite ID sequences into licenses. A license with any other sentence between its clauses is reported
as altered, so it is not mistaken for the original. The projection needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sectorwise.llm.corpus import select_text_columns
from sectorwise.llm.license_rules import (
    CLAUSE_RULES,
    KEYWORDS,
    LICENSE_KINDS,
    NORMALIZATION_RULES,
    PREAMBLE,
    RESTRICTIONS,
    RULES,
    SENTENCE_PATTERNS,
    WEAK_KEYWORDS,
)
from sectorwise.runtime import ensure_parallelism

UNKNOWN = "Unknown"
CLAUSES = sorted(
    {step.rstrip("?") for _, _, sequence in CLAUSE_RULES for step in sequence.split()}
)
# Clauses separated by more than this many sentences are treated as parts of different notices.
MAX_INSERTED = 8

# Notices are line-wrapped, so a single line break is not a sentence boundary. A blank line is (even inside a comment),
# and so is a line that starts a license, copyright or version field.
SENTENCE_END = (
    r"(?<!\bv|\bver|\binc|\bltd|\bco|\bcorp|\b[a-z])[.!?]\s"
    r"|\n[ \t\r*#/;]*(?:\n|(?=(?:licen[sc]e|copyright|version) ?:))"
)

# Placeholder for a sentence unrelated to licensing, used until we know whether it falls between license clauses.
_OTHER = "Other"


def _string_list_sql(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _contains_any_sql(text_sql: str, keywords: Iterable[str]) -> str:
    return " OR ".join(f"contains({text_sql}, '{keyword}')" for keyword in keywords)


def _match_sentence_sql(sentence_sql: str) -> str:
    """Build SQL for a sentence's matching IDs, in order: none if unknown, several if known sentences run together."""
    for pattern, replacement in NORMALIZATION_RULES:
        sentence_sql = f"regexp_replace({sentence_sql}, r'{pattern}', '{replacement}')"
    match_exprs = []
    for name, pattern in SENTENCE_PATTERNS.items():
        version_sql = f"regexp_extract(words, r'{pattern}')" if ":" in name else "''"
        match_exprs.append(
            f"struct(regexp_instr(words, r'{pattern}') AS at, '{name}' AS name, {version_sql} AS version)"
        )
    matches_sql = (
        f"sort_array(filter(array({', '.join(match_exprs)}), hit -> hit.at > 0))"
    )
    id_sql = "concat(hit.name, if(hit.version = '', '', concat('@', rpad(hit.version, 3, '.0'))))"
    return f"transform(array(trim({sentence_sql})), words -> transform({matches_sql}, hit -> {id_sql}))[0]"


def _sentence_ids_sql(lower_text_sql: str) -> str:
    """Build SQL for the IDs of sentences about licensing or between clauses. Texts without keywords are not split."""
    keywords = (*KEYWORDS, *WEAK_KEYWORDS)
    fallback_sql = rf"""CASE WHEN {_contains_any_sql("sentence", KEYWORDS)} THEN '{UNKNOWN} '
                       WHEN sentence RLIKE r'\p{{L}}' THEN '{_OTHER} ' ELSE '' END"""
    known_ids_sql = f"if({_contains_any_sql('sentence', keywords)}, {_match_sentence_sql('sentence')}, array())"
    ids_sql = f"aggregate({known_ids_sql}, '', (ids, id) -> concat(ids, id, ' '), ids -> if(ids = '', {fallback_sql}, ids))"
    all_ids_sql = f"array_join(transform(split({lower_text_sql}, r'{SENTENCE_END}'), sentence -> {ids_sql}), '')"

    clause, inserted = (
        f"(?:(?:{'|'.join(names)}) )"
        for names in (CLAUSES, (UNKNOWN, _OTHER, *RESTRICTIONS))
    )
    gap_start = rf"(?<!\S){clause}(?={inserted}{{1,{MAX_INSERTED}}}{clause})"
    gap_pattern = rf"((?:{gap_start}|\G(?!^)){inserted}{{0,{MAX_INSERTED}}}?){_OTHER} "
    filtered_ids_sql = f"replace(regexp_replace({all_ids_sql}, r'{gap_pattern}', '$1{UNKNOWN} '), '{_OTHER} ', '')"
    return f"if({_contains_any_sql(lower_text_sql, keywords)}, array_remove(split({filtered_ids_sql}, ' '), ''), array())"


def build_rule_pattern(sequence: str, gap_pattern: str = "") -> str:
    """Convert a rule's sentence sequence to a regular expression over space-terminated sentence IDs."""
    pattern = ""
    for step in sequence.split():
        sentence = (
            (gap_pattern if pattern else "")
            + step.rstrip("?").replace("*", r"(@\S+)?")
            + " "
        )
        pattern += (
            r"[^<]*?(?<!\S)"
            if step == "..."
            else f"(?:{sentence})?" if step.endswith("?") else sentence
        )
    return rf"(?<!\S)(?:{PREAMBLE} )?{pattern}"


def _matches(ids_sql: str) -> str:
    """Build SQL for the distinct matched licenses as (kind, name) pairs, in order of appearance."""
    rewrite_sql = f"concat(array_join({ids_sql}, ' '), ' ')"
    gap_pattern = f"((?:(?:{'|'.join((UNKNOWN, *RESTRICTIONS))}) ){{0,{MAX_INSERTED}}})"
    for name, kind, sequence in CLAUSE_RULES:
        # Sentences between the clauses are appended to the license tag without a space, which marks it as altered.
        match_expr = f"<{kind},{name}>" + "".join(
            f"${gap}" for gap in range(1, len(sequence.split()))
        )
        rewrite_sql = f"regexp_replace({rewrite_sql}, r'{build_rule_pattern(sequence, gap_pattern)}', '{match_expr} ')"
    rewrite_sql = rf"regexp_replace({rewrite_sql}, r'<\w+,([^>]+)>(?=\S)', '<restricted,$1-altered> ')"
    for name, kind, sequence in RULES:
        rewrite_sql = f"regexp_replace({rewrite_sql}, r'{build_rule_pattern(sequence)}', '<{kind},{name.replace('*', '$1')}> ')"
    match_expr = f"array_distinct(regexp_extract_all(replace({rewrite_sql}, '@', '-'), '<(.+?)>'))"
    return f"if(size({ids_sql}) = 0, array(), transform({match_expr}, license -> split(license, ',')))"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licenses, returning ``doc_id, kind, licenses, sentence_ids, n_unknown`` for each row of ``docs``.

    ``licenses`` holds SPDX-style names, and ``kind`` is the most restrictive of their ``LICENSE_KINDS``. If no license
    matches, ``kind`` is 'unknown' when the text has licensing-related sentences and 'none' otherwise. ``sentence_ids``
    lists the supporting sentences, ``n_unknown`` of which were not recognized. An altered license gets the suffix
    '-altered' and the kind 'restricted'.

    Null or empty text has the kind 'none'. Duplicate rows and null IDs are preserved, licenses are deduplicated within
    a document, and the earlier rule takes precedence when two match. Texts are never truncated. Empty input returns
    no rows.
    """
    kinds_sql = f"array_intersect(array({_string_list_sql(LICENSE_KINDS)}), transform(found, license -> license[0]))"
    return (
        ensure_parallelism(select_text_columns(docs))
        .selectExpr("doc_id", "lower(coalesce(text, '')) AS lowered")
        .selectExpr("doc_id", f"{_sentence_ids_sql('lowered')} AS sentence_ids")
        .selectExpr("doc_id", "sentence_ids", f"{_matches('sentence_ids')} AS found")
        .selectExpr(
            "doc_id",
            f"coalesce(get({kinds_sql}, 0), if(size(sentence_ids) > 0, 'unknown', 'none')) AS kind",
            "transform(found, license -> license[1]) AS licenses",
            "sentence_ids",
            f"size(filter(sentence_ids, id -> id = '{UNKNOWN}')) AS n_unknown",
        )
    )
