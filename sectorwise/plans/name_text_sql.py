"""DuckDB SQL equivalents of the queries in :mod:`sectorwise.plans.name_text`."""

from sectorwise.functions.lexicon import INDUSTRY_FLAGS
from sectorwise.functions.names import BASIC, FULL, Flags, NormalizationConfig


def _expand_name(name: str, style: NormalizationConfig) -> str:
    """Build an expression that lowercases ``name`` and expands its legal forms.

    DuckDB regexes lack lookarounds, so sentinel characters mark word boundaries: chr(1) starts a word,
    chr(2) ends it, and chr(3) ends a replaced word.
    """
    expr = rf"regexp_replace(lower(coalesce({name}, '')), '[\p{{L}}\p{{N}}_]+', chr(1) || '\0' || chr(2), 'g')"
    for legal_form, expansion in style.legal_forms.items():
        expr = f"replace({expr}, chr(1) || '{legal_form}' || chr(2), chr(1) || '{expansion}' || chr(3))"
        expr = f"replace({expr}, chr(3) || '.' || chr(1), '')"
        expr = f"replace({expr}, chr(3), chr(2))"
    return f"translate({expr}, chr(1) || chr(2), '')"


def flag_list(name: str, flags: Flags = FULL.flags) -> str:
    flag_exprs = [
        f"if(regexp_matches(lower({name}), '{'|'.join(flags[flag])}'), '{flag}', NULL)"
        for flag in flags
    ]
    return (
        f"list_filter([{', '.join(flag_exprs)}]::text[], lambda flag: flag IS NOT NULL)"
    )


def with_text(
    rows: str,
    name: str = "name_org",
    style: NormalizationConfig = FULL,
    stop_words: str = "stop_words",
) -> str:
    """Build a subquery adding the ``expanded``, ``normalized``, ``features`` and ``combined`` columns to ``rows``."""
    when_clauses = " ".join(
        f"WHEN '{abbr}' THEN '{expansion}'"
        for abbr, expansion in style.abbreviations.items()
    )
    return f"""(
        SELECT * EXCLUDE (stop_list),
               array_to_string([CASE token WHEN NULL THEN NULL {when_clauses} ELSE token END
                                FOR token IN regexp_extract_all(expanded, '[a-z0-9_-]+')
                                IF NOT list_contains(stop_list, token)], ' ') AS normalized,
               normalized || ' ' || features AS combined
        FROM (SELECT *,
                     {_expand_name(name, style)} AS expanded,
                     array_to_string({flag_list(name, style.flags)}, ' ') AS features,
                     (SELECT coalesce(list(word), []) FROM {stop_words}) AS stop_list
              FROM {rows}))"""


_BOTH_STYLES = f"""{with_text("organizations", "name")} AS f
    JOIN {with_text("organizations", "name", BASIC)} AS b USING (row_id)"""

EXPAND_LEGAL_FORMS = (
    f"SELECT row_id, f.expanded, b.expanded AS expanded_basic FROM {_BOTH_STYLES}"
)

NORMALIZE_NAMES = (
    f"SELECT row_id, f.normalized, b.normalized AS normalized_basic FROM {_BOTH_STYLES}"
)

INDUSTRY_KEYWORD_FLAGS = f"SELECT row_id, unnest({flag_list('name', INDUSTRY_FLAGS)}) AS flag FROM organizations"

COMBINED_TEXT = f"SELECT row_id, f.features, f.combined, b.combined AS combined_basic FROM {_BOTH_STYLES}"
