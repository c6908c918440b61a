"""Extract word or character n-grams from model input text for TF-IDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def word_terms(text: str, shortest: int = 1, longest: int = 1) -> Column:
    """Return all word n-grams of length ``shortest`` to ``longest``. Single-character words are ignored."""
    words = rf"regexp_extract_all({text}, r'\w\w+', 0)"

    def ngrams_sql(length: int) -> str:
        if length == 1:
            return words
        return rf"regexp_extract_all(array_join({words}, ' '), r'(?=(\w+(?: \w+){{{length - 1}}}))\w+', 1)"

    return expr(f"concat({', '.join(map(ngrams_sql, range(shortest, longest + 1)))})")


def char_terms(text: str, shortest: int = 3, longest: int = 5) -> Column:
    """Return all character n-grams of length ``shortest`` to ``longest`` within each token.

    Tokens are padded with one space on each side. A padded token shorter than ``shortest`` yields a single term.
    """
    # Put each token on its own line so a dot in the pattern cannot match across token boundaries.
    token_lines = rf"regexp_replace(trim({text}), '([^ ]+) *', ' $1 \n')"

    def ngrams_sql(length: int) -> str:
        short_token_pattern = "|^.+$" if length == shortest > len(" a ") else ""
        return f"regexp_extract_all({token_lines}, '(?dm)(?=({'.' * length}{short_token_pattern}))', 1)"

    return expr(f"concat({', '.join(map(ngrams_sql, range(shortest, longest + 1)))})")


ANALYZERS = {"word": word_terms, "char": char_terms}
