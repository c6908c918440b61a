"""DuckDB SQL equivalents of the queries in :mod:`sectorwise.plans.neighbours`, using exact brute-force search."""

from sectorwise.functions.names import BASIC
from sectorwise.plans.name_text_sql import with_text
from sectorwise.plans.training_data_sql import concept_usable_rows, usable_rows
from sectorwise.plans.vectors_sql import chars, vocabulary, weights, words


def _similarity_pairs(
    train: str,
    queries: str,
    terms: str,
    *vocab_limits: float | str,
    sublinear: bool = True,
) -> str:
    return f"""
        WITH train AS MATERIALIZED {train}, queries AS MATERIALIZED {queries},
        vocabulary AS MATERIALIZED ({vocabulary(terms, *vocab_limits)}), pairs AS (
            SELECT q.row_id, t.row_id AS train_row_id, round(sum(q.weight * t.weight), 9) AS similarity
            FROM {weights("queries", terms, sublinear)} AS q
            JOIN {weights("train", terms, sublinear)} AS t USING (term_index)
            GROUP BY q.row_id, t.row_id
        )"""


def _concept_similarity_pairs(
    terms: str, *vocab_limits: float, sublinear: bool = True
) -> str:
    train = with_text(concept_usable_rows(), style=BASIC)
    queries = with_text("holdout_orgs", style=BASIC)
    return _similarity_pairs(train, queries, terms, *vocab_limits, sublinear=sublinear)


def _top_k_neighbours(k: int, other_oids: bool = False) -> str:
    padded_pairs = f"FROM pairs UNION ALL SELECT row_id, unnest((SELECT max(row_id, {k}) FROM train)), 0 FROM queries"
    other_oid_pairs = """SELECT q.row_id, t.row_id AS train_row_id, coalesce(similarity, 0) AS similarity
                 FROM queries AS q JOIN train AS t ON q.oid != t.oid
                 LEFT JOIN pairs ON pairs.row_id = q.row_id AND pairs.train_row_id = t.row_id"""
    return f"""
        SELECT n.*, name_org AS train_name, oc_id AS train_oc_id, business, grp, industry
        FROM (SELECT row_id, train_row_id, max(similarity) AS similarity,
                     (row_number() OVER (PARTITION BY row_id ORDER BY max(similarity) DESC, train_row_id DESC))::int
                         AS place
              FROM ({other_oid_pairs if other_oids else padded_pairs})
              GROUP BY row_id, train_row_id QUALIFY place <= {k}) AS n
        JOIN train ON train.row_id = n.train_row_id"""


def level_neighbours(
    terms: str,
    k: int = 3,
    queries: str = "holdout_orgs",
    labeled: str = "labeled_orgs",
    other_oids: bool = False,
    **text_options,
) -> str:
    """Build a subquery of each query row's nearest neighbours under the level model, with their training columns."""
    train = with_text(usable_rows(labeled), **text_options)
    prepared_queries = with_text(queries, **text_options)
    return f"({_similarity_pairs(train, prepared_queries, terms)} {_top_k_neighbours(k, other_oids)})"


def concept_neighbours(
    k: int, terms: str, *vocab_limits: float, sublinear: bool = True
) -> str:
    """Build a subquery of each holdout row's nearest neighbours under the concept model, with their training columns."""
    return f"({_concept_similarity_pairs(terms, *vocab_limits, sublinear=sublinear)} {_top_k_neighbours(k)} WHERE similarity >= 0.05)"


def open_vocabulary_neighbours(train: str, queries: str) -> str:
    """Build the tuned concept model's neighbour subquery for arbitrary rows, with no limit on vocabulary size."""
    pairs = _similarity_pairs(
        with_text(train, style=BASIC),
        with_text(queries, style=BASIC),
        words(),
        1,
        0.8,
        "ALL",
    )
    return f"({pairs} {_top_k_neighbours(3)} WHERE similarity >= 0.05)"


WORD_NEIGHBOURS = f"SELECT row_id, place, train_row_id, train_name, similarity FROM {level_neighbours(words())}"

CHAR_NEIGHBOURS = f"SELECT row_id, place, train_row_id, train_name, similarity FROM {level_neighbours(chars())}"

JOINED_WORD_NEIGHBOURS = WORD_NEIGHBOURS

ROUTED_CHAR_NEIGHBOURS = CHAR_NEIGHBOURS

CONCEPT_NEIGHBOURS = f"""
    SELECT row_id, place, train_row_id, train_name, train_oc_id, similarity FROM {concept_neighbours(3, words())}"""

SIMILARITY_REACH = f"""
    {_concept_similarity_pairs(words())}
    SELECT queries.row_id, count(*) FILTER (similarity >= 0.05) AS match_count,
           count(DISTINCT train.oc_id) FILTER (similarity >= 0.05) AS concept_count,
           coalesce(sum(similarity) FILTER (similarity >= 0.05), 0) AS similarity_sum,
           coalesce(max(similarity), 0) AS best_similarity
    FROM queries LEFT JOIN pairs ON pairs.row_id = queries.row_id LEFT JOIN train ON train.row_id = train_row_id
    GROUP BY queries.row_id"""
