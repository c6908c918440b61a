"""DuckDB SQL equivalents of the queries in :mod:`sectorwise.plans.predictions`, excluding the forest models."""

from sectorwise.plans.ingestion_sql import PREPARE_DATASET
from sectorwise.plans.neighbours_sql import (
    concept_neighbours,
    level_neighbours,
    open_vocabulary_neighbours,
)
from sectorwise.plans.predictions import SAMPLE_NAMES
from sectorwise.plans.register_sql import PIVOT_CATEGORIES, RESOLVE_MERGED_CONCEPTS
from sectorwise.plans.training_data_sql import LABEL, LEVEL, concept_usable_rows
from sectorwise.plans.vectors_sql import chars, words

PHRASES = (words(3), 2, 0.9)


def _rank_votes(votes: str, partition_cols: str) -> str:
    """Build a subquery ranking ``choice`` values by total similarity, partitioned by ``partition_cols``."""
    return f"""(
        SELECT {partition_cols}, choice, sum(similarity) AS score,
               coalesce(sum(similarity) / nullif(sum(sum(similarity)) OVER (PARTITION BY {partition_cols}), 0), 0) AS share,
               (row_number() OVER (PARTITION BY {partition_cols} ORDER BY round(sum(similarity), 9) DESC, min(place)))::int
                   AS standing
        FROM {votes} GROUP BY {partition_cols}, choice)"""


def _rank_level_votes(neighbours: str) -> str:
    return _rank_votes(
        f"(SELECT *, {LEVEL}, {LABEL} AS choice FROM {neighbours})", "row_id, level"
    )


def stage_predictions(neighbours: str) -> str:
    """Build a subquery of one cascade stage's predicted labels and confidence for each query row."""
    return f"""(
        SELECT row_id, max(choice) FILTER (level = 'Business') AS pred_business,
               max(choice) FILTER (level = 'Group') AS pred_grp,
               max(choice) FILTER (level = 'Industry') AS pred_industry, avg(share) AS confidence
        FROM {_rank_level_votes(neighbours)} WHERE standing = 1 GROUP BY row_id)"""


def cascade(
    queries: str = "holdout_orgs", labeled: str = "labeled_orgs", k: int = 3, **options
) -> str:
    """Build CTEs for the cascade's predictions (``answers``) and each stage's neighbours (``by_words``, ``by_chars``)."""
    return f"""
        WITH asked AS MATERIALIZED (SELECT * FROM {queries}),
        known AS MATERIALIZED (SELECT * FROM {labeled}),
        by_words AS MATERIALIZED {level_neighbours(words(), k, "asked", "known", **options)},
        sure AS MATERIALIZED (SELECT * FROM {stage_predictions("by_words")} WHERE round(confidence, 9) > 0.47),
        unsure AS (SELECT * FROM asked ANTI JOIN sure USING (row_id)),
        by_chars AS MATERIALIZED {level_neighbours(chars(), k, "unsure", "known", **options)},
        answers AS (
            SELECT *, 'word_ngram' AS model_used FROM sure
            UNION ALL
            SELECT row_id, pred_business, pred_grp, pred_industry, coalesce(confidence, 0), 'char_ngram'
            FROM unsure LEFT JOIN {stage_predictions("by_chars")} USING (row_id)
        )"""


_CONCEPTS = f"""
    WITH concepts AS (
        SELECT oc_id, business, grp, industry, count(*) OVER (PARTITION BY oc_id) AS size
        FROM {concept_usable_rows()} QUALIFY row_id = min(row_id) OVER (PARTITION BY oc_id))"""


def _rank_concept_votes(neighbours: str) -> str:
    return _rank_votes(f"(SELECT *, train_oc_id AS choice FROM {neighbours})", "row_id")


def concept_predictions(
    k: int, terms: str, *vocab_limits: float, sublinear: bool = True
) -> str:
    neighbours = concept_neighbours(k, terms, *vocab_limits, sublinear=sublinear)
    return f"""
        {_CONCEPTS}
        SELECT row_id, pred_oc_id, business AS pred_business, grp AS pred_grp, industry AS pred_industry,
               confidence, is_fallback
        FROM (SELECT row_id, coalesce(share, 0) AS confidence, choice IS NULL AS is_fallback,
                     coalesce(choice, (SELECT first(oc_id ORDER BY size DESC, oc_id) FROM concepts)) AS pred_oc_id
              FROM holdout_orgs
              LEFT JOIN (SELECT * FROM {_rank_concept_votes(neighbours)} WHERE standing = 1) USING (row_id))
        LEFT JOIN concepts ON oc_id = pred_oc_id"""


CONCEPT_KNN_PREDICT = concept_predictions(3, words())

CONCEPT_ALTERNATIVES = f"""
    {_CONCEPTS}
    SELECT row_id, standing AS place, oc_id, business, grp, industry, share AS score_share
    FROM {_rank_concept_votes(concept_neighbours(5, *PHRASES))} JOIN concepts ON oc_id = choice
    WHERE standing BETWEEN 2 AND 4"""

LEVEL_VOTE = f"""
    SELECT row_id, level, choice AS label, score, share, standing AS place
    FROM {_rank_level_votes(level_neighbours(words()))}"""

CASCADE_PREDICT = f"{cascade()} SELECT * FROM answers"

VALIDATE_REQUESTS = """
    SELECT request_id,
           CASE WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(parsed, '$.company') = 'VARCHAR' THEN 'ok' ELSE 'bad_company' END AS status,
           if(status = 'ok', parsed ->> '$.company', NULL) AS company
    FROM (SELECT DISTINCT request_id, if(json_valid(body), body, NULL) AS parsed FROM name_requests)"""

VALID_REQUESTS = f"(SELECT request_id AS row_id, company AS name_org FROM ({VALIDATE_REQUESTS}) WHERE status = 'ok')"

_RESPONSE_COLUMNS = "row_id AS request_id, pred_business AS business, pred_grp AS grp, pred_industry AS industry, confidence"
_SIMILAR_NAME_COLUMNS = ", ".join(
    f"max(train_name) FILTER (place = {n}) AS similar_{n}, max(similarity) FILTER (place = {n}) AS similarity_{n}"
    for n in (1, 2, 3)
)
_SIMILAR_NAMES = f"""(
    SELECT row_id, model_used, {_SIMILAR_NAME_COLUMNS}
    FROM (SELECT *, 'word_ngram' AS model_used FROM by_words UNION ALL SELECT *, 'char_ngram' FROM by_chars)
    GROUP BY row_id, model_used)"""

SCORE_REQUESTS = f"""
    {cascade(VALID_REQUESTS)}
    SELECT {_RESPONSE_COLUMNS}, shown.* EXCLUDE (row_id, model_used)
    FROM answers LEFT JOIN {_SIMILAR_NAMES} AS shown USING (row_id, model_used)"""

EXPLAIN_ANSWERS = f"""
    {cascade(VALID_REQUESTS, k=9)}
    SELECT row_id AS request_id, place, train_row_id, train_name, similarity,
           coalesce(similarity / nullif(sum(similarity) OVER (PARTITION BY row_id), 0), 0) AS vote_share,
           (business = pred_business)::int + (grp = pred_grp)::int + (industry = pred_industry)::int AS agreeing_levels,
           pred_business, pred_grp, pred_industry, confidence, model_used
    FROM answers
    JOIN (SELECT *, 'word_ngram' AS model_used FROM by_words UNION ALL SELECT *, 'char_ngram' FROM by_chars)
        USING (row_id, model_used)
    QUALIFY place <= 5"""

EXTRACTS_TO_ANSWERS = f"{cascade(VALID_REQUESTS, f'({PREPARE_DATASET})')} SELECT {_RESPONSE_COLUMNS}, model_used FROM answers"

_UNCODED_REGISTER = f"""(
    SELECT row_id, name AS name_org FROM organizations
    WHERE name IS NOT NULL
      AND oid NOT IN (SELECT oid FROM ({PIVOT_CATEGORIES}) WHERE 'Uncoded' NOT IN (business, grp, industry)))"""

CLASSIFY_UNCODED_REGISTER = f"""
    {cascade(_UNCODED_REGISTER)}
    SELECT row_id, oid, pred_business, pred_grp, pred_industry, confidence, model_used
    FROM answers JOIN organizations USING (row_id)"""

_MISSING_LABEL_COUNT = "len([label FOR label IN [business, grp, industry] IF coalesce(label, 'Uncoded') = 'Uncoded'])"

FILL_MISSING_LABELS = f"""
    {cascade(f"(SELECT * FROM labeled_orgs WHERE name_org IS NOT NULL AND {_MISSING_LABEL_COUNT} > 0)")}
    SELECT row_id, oid, coalesce(nullif(business, 'Uncoded'), pred_business, business) AS business,
           coalesce(nullif(grp, 'Uncoded'), pred_grp, grp) AS grp,
           coalesce(nullif(industry, 'Uncoded'), pred_industry, industry) AS industry,
           if(confidence IS NULL, 0, {_MISSING_LABEL_COUNT})::int AS filled_levels, confidence
    FROM labeled_orgs LEFT JOIN (SELECT * FROM answers WHERE pred_business IS NOT NULL) USING (row_id)"""

_LINKED = f"""(
    SELECT row_id, name AS name_org, coalesce(final_oc_id, oc_id) AS oc_id, '' AS business, '' AS grp, '' AS industry
    FROM organizations LEFT JOIN ({RESOLVE_MERGED_CONCEPTS}) USING (oc_id)
    WHERE name IS NOT NULL AND organizations.oc_id IS NOT NULL)"""
_UNLINKED = (
    "(SELECT row_id, oid, name AS name_org FROM organizations WHERE oc_id IS NULL)"
)

SUGGEST_CONCEPT_LINKS = f"""
    WITH near AS MATERIALIZED {open_vocabulary_neighbours(_LINKED, _UNLINKED)}, winners AS (
        SELECT row_id, choice, share, train_row_id, similarity
        FROM {_rank_concept_votes("near")} JOIN near USING (row_id)
        WHERE standing = 1 AND train_oc_id = choice QUALIFY place = min(place) OVER (PARTITION BY row_id)
    )
    SELECT row_id, oid, choice AS suggested_oc_id, coalesce(share, 0) AS confidence, train_row_id AS match_row_id,
           similarity
    FROM {_UNLINKED} LEFT JOIN winners USING (row_id)"""

_WITH_ADDED_ROWS = """(
    SELECT * REPLACE (row_number() OVER (ORDER BY is_added, row_id) AS row_id)
    FROM (SELECT *, false AS is_added FROM labeled_orgs UNION ALL SELECT *, true FROM holdout_orgs))"""


def _prefixed_predictions(prefix: str, labeled: str) -> str:
    return f"""({cascade(VALID_REQUESTS, labeled)}
        SELECT row_id AS request_id, pred_business AS {prefix}_business, pred_grp AS {prefix}_grp,
               pred_industry AS {prefix}_industry, confidence AS {prefix}_confidence
        FROM answers)"""


UPDATE_LEVEL_MODEL = f"""
    SELECT *, (old_business != new_business)::int + (old_grp != new_grp)::int + (old_industry != new_industry)::int
                  AS changed_levels
    FROM {_prefixed_predictions("old", "labeled_orgs")} JOIN {_prefixed_predictions("new", _WITH_ADDED_ROWS)} USING (request_id)
    WHERE old_business IS NOT NULL"""

_PREDICTION_COLUMNS = "name_org AS name, pred_business, pred_grp, pred_industry, confidence, similar_1, similar_2, similar_3"

ANSWER_SINGLE_NAMES = f"""
    WITH holdout_orgs AS (
        SELECT unnest(range({len(SAMPLE_NAMES)})) AS row_id, unnest({list(SAMPLE_NAMES)}) AS name_org
    ), by_concept AS (
        SELECT 'concept_knn' AS model, {_PREDICTION_COLUMNS}
        FROM ({CONCEPT_KNN_PREDICT}) JOIN holdout_orgs USING (row_id)
        LEFT JOIN (SELECT row_id, {_SIMILAR_NAME_COLUMNS} FROM {concept_neighbours(3, words())} GROUP BY row_id) USING (row_id)
    ), by_level AS (
        {cascade()}
        SELECT 'level_knn' AS model, {_PREDICTION_COLUMNS}
        FROM answers JOIN asked USING (row_id) JOIN {_SIMILAR_NAMES} USING (row_id, model_used)
    )
    SELECT * FROM (FROM by_concept UNION ALL FROM by_level) WHERE pred_business IS NOT NULL"""
