"""Normalize raw organization names into model input text.

Unless the stop word list is very long, the expressions use only string functions without lambdas, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
)

from sectorwise.functions import lexicon
from sectorwise.functions.expressions import is_in_sql

Flags = Mapping[str, tuple[str, ...]]
# Maps a column name to its normalized text, for jobs that need an alternative to :func:`normalize_name`.
Preprocessor = Callable[[str], Column]

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_TOKEN_CHARACTERS = "a-z0-9_-"
# Longer stop word lists use a per-token hash set lookup instead of a regex.
_MAX_WORDS_IN_PATTERN = 500


@dataclass(frozen=True)
class NormalizationConfig:
    """Replacements, keyword flags and stop word exemptions that a model family applies to names."""

    legal_forms: Mapping[str, str]
    abbreviations: Mapping[str, str]
    flags: Flags
    exempt_words: tuple[str, ...] = ()


# Used by the concept model and the random forests.
BASIC = NormalizationConfig(
    legal_forms=lexicon.LEGAL_FORMS,
    abbreviations=lexicon.ABBREVIATIONS | {"assoc": "associates"},
    flags=lexicon.INDUSTRY_FLAGS | lexicon.LEGAL_TYPE_FLAGS | lexicon.SCOPE_FLAGS,
)
# Used by the level model, which also recognizes membership organizations.
FULL = NormalizationConfig(
    legal_forms=lexicon.LEGAL_FORMS | {"assoc": "association"},
    abbreviations=lexicon.ABBREVIATIONS | {"assoc": "association"},
    flags=lexicon.INDUSTRY_FLAGS
    | lexicon.LEGAL_TYPE_FLAGS
    | lexicon.MEMBERSHIP_FLAGS
    | lexicon.SCOPE_FLAGS,
)


def _lowercase_sql(name_col: str) -> str:
    return f"lower(coalesce({name_col}, ''))"


def _expand_legal_forms_sql(name_col: str, config: NormalizationConfig) -> str:
    text = _lowercase_sql(name_col)
    for form, expansion in config.legal_forms.items():
        # Placing the lookbehind after the literal lets the regex engine skip most positions cheaply.
        whole_word_pattern = rf"{form}(?<!{_WORD_CHARACTER}{form})(?:\.(?={_WORD_CHARACTER})|(?!{_WORD_CHARACTER}))"
        text = f"regexp_replace({text}, r'{whole_word_pattern}', '{expansion}')"
    # Most names have no legal form, so a single regex check lets them skip all the replacements.
    any_form_pattern = f"(?<![a-z])(?:{'|'.join(config.legal_forms)})(?![a-z])"
    return f"if({_lowercase_sql(name_col)} RLIKE '{any_form_pattern}', {text}, {_lowercase_sql(name_col)})"


def _flags_sql(name_col: str, flags: Flags) -> str:
    if not flags:
        return "''"

    def match_flag_sql(flag: str) -> str:
        has_keyword = " OR ".join(
            f"contains({_lowercase_sql(name_col)}, '{keyword}')"
            for keyword in flags[flag]
        )
        return f"if({has_keyword}, '{flag}', NULL)"

    return f"concat_ws(' ', {', '.join(map(match_flag_sql, flags))})"


def _tokenize_sql(name_col: str, config: NormalizationConfig) -> str:
    return f"regexp_extract_all({_expand_legal_forms_sql(name_col, config)}, '[{_TOKEN_CHARACTERS}]+', 0)"


def tokens(name_col: str, config: NormalizationConfig = FULL) -> Column:
    """Tokenize the name with legal forms expanded, before stop word removal and abbreviation expansion."""
    return expr(_tokenize_sql(name_col, config))


def expand_legal_forms(name_col: str, config: NormalizationConfig = FULL) -> Column:
    """Lowercase the name and expand its legal forms. A null name returns an empty string.

    A dot after a legal form is consumed only if a word immediately follows: 'Co.Ltd' becomes 'companylimited'.
    """
    return expr(_expand_legal_forms_sql(name_col, config))


def normalize_name(
    name_col: str, stop_words: Iterable[str], config: NormalizationConfig = FULL
) -> Column:
    """Normalize the name to ASCII tokens, removing stop words and expanding legal forms and abbreviations."""
    # Pad each token with its own space on both sides, so ' token ' matches whole tokens, even adjacent ones.
    text = f"concat(' ', regexp_replace({_expand_legal_forms_sql(name_col, config)}, '[^{_TOKEN_CHARACTERS}]+', '  '), ' ')"
    words_to_remove = [
        word for word in stop_words if re.fullmatch(f"[{_TOKEN_CHARACTERS}]+", word)
    ]
    words_to_remove = [
        word for word in words_to_remove if word not in config.exempt_words
    ]
    if len(words_to_remove) > _MAX_WORDS_IN_PATTERN:
        filtered_tokens = f"filter({_tokenize_sql(name_col, config)}, token -> NOT {is_in_sql('token', words_to_remove)})"
        text = f"concat(' ', array_join({filtered_tokens}, '  '), ' ')"
    elif words_to_remove:
        text = f"regexp_replace({text}, ' (?:{'|'.join(words_to_remove)}) ', '')"
    for abbreviation, expansion in config.abbreviations.items():
        text = f"replace({text}, ' {abbreviation} ', ' {expansion} ')"
    return expr(f"trim(replace({text}, '  ', ' '))")


def extract_flags(name_col: str, flags: Flags = FULL.flags) -> Column:
    """Return the space-separated flags whose keywords occur anywhere in the name, even inside a word."""
    return expr(_flags_sql(name_col, flags))


def extract_flag_array(name_col: str, flags: Flags = FULL.flags) -> Column:
    """Return the flags from :func:`extract_flags` as an array."""
    return expr(f"array_remove(split({_flags_sql(name_col, flags)}, ' '), '')")


def build_model_text(
    name_col: str, stop_words: Iterable[str], config: NormalizationConfig = FULL
) -> Column:
    """Build the model input text: the normalized name and its flags, separated by a space."""
    return concat_ws(
        " ",
        normalize_name(name_col, stop_words, config),
        extract_flags(name_col, config.flags),
    )


def distinct_words(normalized_name: Column) -> Column:
    """Return the distinct words of a normalized name, splitting on spaces and hyphens but not underscores."""
    return array_distinct(regexp_extract_all(normalized_name, lit("[^ -]+"), 0))


def group_key(normalized_name: Column, concept_id_col: str = "oc_id") -> Column:
    """Return the grouping key for variants of a name: the concept id, falling back to the normalized name."""
    return coalesce(
        expr(f"concat('concept::', {concept_id_col})"),
        concat(lit("name::"), normalized_name),
    )
