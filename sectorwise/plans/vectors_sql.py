"""DuckDB SQL equivalents of the plans in :mod:`sectorwise.plans.vectors`."""

from sectorwise.functions.names import BASIC
from sectorwise.plans.name_text_sql import with_text
from sectorwise.plans.splitting_sql import keyed_rows
from sectorwise.plans.training_data_sql import concept_usable_rows


def words(max_n: int = 1) -> str:
    """Return a SQL expression that lists the word n-grams of ``combined``, for n = 1 to ``max_n``."""
    ngrams = f"""flatten([[array_to_string(ws[i:i + n - 1], ' ') FOR i IN range(1, len(ws) - n + 2)]
                        FOR n IN range(1, {max_n} + 1)])"""
    return f"[{ngrams} FOR ws IN [regexp_extract_all(combined, '[a-z0-9_]{{2,}}')]][1]"


def chars(min_n: int = 3, max_n: int = 5) -> str:
    """Return a SQL expression that lists the character n-grams of ``combined``."""
    return f"""flatten([flatten([[(' ' || token || ' ')[i:i + n - 1] FOR i IN range(1, len(token) - n + 4)]
                                 FOR n IN range({min_n}, {max_n} + 1)])
                        FOR token IN regexp_extract_all(combined, '[^ ]+')])"""


def _term_counts(relation: str, terms_expr: str) -> str:
    exploded = f"SELECT row_id, unnest({terms_expr}) AS term FROM {relation}"
    return f"(SELECT row_id, term, count(*) AS term_count FROM ({exploded}) GROUP BY row_id, term)"


def vocabulary(
    terms_expr: str, min_df: int = 1, max_df: float = 0.8, max_terms: int | str = 5000
) -> str:
    """Return a query that builds the vocabulary from the ``train`` relation."""
    return f"""
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::int AS term_index, doc_freq, total_count,
               ln((1 + (SELECT count(*) FROM train)) / (1 + doc_freq)) + 1 AS idf
        FROM (SELECT term, count(*) AS doc_freq, sum(term_count)::bigint AS total_count
              FROM {_term_counts("train", terms_expr)} GROUP BY term
              HAVING doc_freq BETWEEN {min_df} AND {max_df} * (SELECT count(*) FROM train)
              ORDER BY total_count DESC, term LIMIT {max_terms})"""


def weights(relation: str, terms_expr: str, sublinear: bool = True) -> str:
    """Return a subquery of L2-normalized TF-IDF vectors for ``relation``, using the ``vocabulary`` relation."""
    tf_expr = "(1 + ln(term_count))" if sublinear else "term_count"
    return f"""(
        SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_id)) AS weight
        FROM (SELECT *, {tf_expr} * idf AS raw FROM {_term_counts(relation, terms_expr)} JOIN vocabulary USING (term)))"""


_LEVEL_TRAIN = f"WITH train AS MATERIALIZED {keyed_rows()}"
_CONCEPT_TRAIN = (
    f"WITH train AS MATERIALIZED {with_text(concept_usable_rows(), style=BASIC)}"
)

WORD_VOCABULARY = f"{_LEVEL_TRAIN} {vocabulary(words())}"

PHRASE_VOCABULARY = f"{_CONCEPT_TRAIN} {vocabulary(words(3), 2, 0.9)}"

CHAR_VOCABULARY = f"{_LEVEL_TRAIN} {vocabulary(chars())}"

WORD_VECTORS = f"""
    {_LEVEL_TRAIN}, vocabulary AS ({vocabulary(words())})
    SELECT row_id, term, term_count, weight FROM {weights("train", words())}"""

CHAR_VECTORS = f"""
    {_LEVEL_TRAIN}, vocabulary AS ({vocabulary(chars())})
    SELECT row_id, term, term_count, weight FROM {weights("train", chars())}"""

FOREST_FEATURES = f"""
    {_CONCEPT_TRAIN}, vocabulary AS ({vocabulary(words(2), 2)})
    SELECT row_id, term_index, term, weight FROM {weights("train", words(2))}"""

TRANSFORM_UNSEEN_NAMES = f"""
    {_LEVEL_TRAIN}, vocabulary AS ({vocabulary(words())})
    SELECT row_id, term, weight FROM {weights(with_text("holdout_orgs"), words())}"""


def _coverage(stage: str, terms_expr: str) -> str:
    return f"""(
        SELECT row_id, count(term) AS {stage}_terms, count(idf) AS {stage}_known
        FROM register LEFT JOIN {_term_counts("register", terms_expr)} USING (row_id)
        LEFT JOIN ({vocabulary(terms_expr)}) USING (term) GROUP BY row_id)"""


VOCABULARY_COVERAGE = f"""
    {_LEVEL_TRAIN}, register AS MATERIALIZED {with_text("organizations", "name")}
    SELECT * FROM {_coverage("word", words())} JOIN {_coverage("char", chars())} USING (row_id)"""

LEVEL_MODEL_ROUND_TRIP = f"""
    SELECT row_id, name_org, oc_id, business, grp, industry, group_key, combined,
           coalesce(w.terms, 0) AS word_terms, coalesce(w.total, 0) AS word_weight_sum,
           coalesce(c.terms, 0) AS char_terms, coalesce(c.total, 0) AS char_weight_sum, 3 AS k
    FROM {keyed_rows()}
    LEFT JOIN (SELECT row_id, count(*) AS terms, sum(weight) AS total FROM ({WORD_VECTORS}) GROUP BY row_id) AS w
        USING (row_id)
    LEFT JOIN (SELECT row_id, count(*) AS terms, sum(weight) AS total FROM ({CHAR_VECTORS}) GROUP BY row_id) AS c
        USING (row_id)"""
