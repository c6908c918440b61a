"""DuckDB SQL equivalents of the queries in :mod:`sectorwise.plans.evaluation`."""

from dataclasses import replace

from sectorwise.functions.lexicon import INFORMATIVE_WORDS
from sectorwise.functions.names import FULL
from sectorwise.plans.name_text_sql import with_text
from sectorwise.plans.neighbours_sql import level_neighbours
from sectorwise.plans.predictions_sql import (
    CONCEPT_KNN_PREDICT,
    PHRASES,
    cascade,
    concept_predictions,
    stage_predictions,
)
from sectorwise.plans.splitting_sql import keyed_rows
from sectorwise.plans.training_data_sql import (
    LABEL,
    LEVEL,
    concept_usable_rows,
    usable_rows,
)
from sectorwise.plans.vectors_sql import chars, words

REVIEWS = """(
    SELECT DISTINCT * RENAME (guess_business AS pred_business, guess_grp AS pred_grp, guess_industry AS pred_industry)
    FROM reviewed_guesses WHERE 'Uncoded' NOT IN (business, grp, industry))"""

_ACCURACY = {
    label: f"avg(if({label} = pred_{label}, 1, 0))"
    for label in ("business", "grp", "industry")
}
LEVEL_ACCURACIES = ", ".join(
    f"{accuracy} AS {label}_accuracy" for label, accuracy in _ACCURACY.items()
)
OVERALL_ACCURACY = f"({' + '.join(_ACCURACY.values())}) / 3 AS overall_accuracy"


def _unpivot_levels(predictions: str) -> str:
    predicted_label = (
        "unnest([pred_business, pred_grp, pred_industry]) AS guessed_label"
    )
    return f"(SELECT *, {LEVEL}, {LABEL} AS true_label, {predicted_label} FROM {predictions})"


def _label_scores(predictions: str, group_by: str) -> str:
    return f"""
        SELECT {group_by}, level, label, count(*) FILTER (label = true_label) AS true_count,
               count(*) FILTER (label = guessed_label) AS guess_count,
               count(*) FILTER (true_label = guessed_label) AS hit_count,
               2 * hit_count / (true_count + guess_count) AS f1
        FROM (SELECT *, unnest(list_distinct([true_label, guessed_label])) AS label FROM {_unpivot_levels(predictions)})
        GROUP BY {group_by}, level, label"""


def level_scores(
    predictions: str, group_by: str, count_alias: str = "test_rows"
) -> str:
    return f"""
        WITH guesses AS MATERIALIZED (SELECT * FROM {predictions})
        SELECT {group_by}, level, {count_alias}, accuracy, f1_macro, overall_accuracy, mean_confidence
        FROM (SELECT {group_by}, count(*) AS {count_alias}, {OVERALL_ACCURACY}, avg(confidence) AS mean_confidence
              FROM guesses GROUP BY {group_by})
        JOIN (SELECT {group_by}, level, avg(if(true_label = guessed_label, 1, 0)) AS accuracy
              FROM {_unpivot_levels("guesses")} GROUP BY {group_by}, level) USING ({group_by})
        JOIN (SELECT {group_by}, level, avg(f1) AS f1_macro
              FROM ({_label_scores("guesses", group_by)}) GROUP BY {group_by}, level) USING ({group_by}, level)"""


def _variant_scores(test_rows: str, **prediction_queries: str) -> str:
    variants = " UNION ALL ".join(
        f"SELECT '{variant}' AS variant, row_id, pred_business, pred_grp, pred_industry, confidence FROM ({query})"
        for variant, query in prediction_queries.items()
    )
    return level_scores(f"({variants}) JOIN {test_rows} USING (row_id)", "variant")


GUESS_METRICS = level_scores(REVIEWS, "model", "review_count")

PER_LABEL_F1 = _label_scores(REVIEWS, "model")

CONFUSION_COUNTS = f"""
    SELECT model, level, true_label, guessed_label, count(*) AS review_count,
           count(*) / sum(count(*)) OVER (PARTITION BY model, level, true_label) AS share_of_true
    FROM {_unpivot_levels(REVIEWS)} GROUP BY model, level, true_label, guessed_label
    QUALIFY guessed_label IS NOT NULL"""

ACCURACY_BY_CONFIDENCE = f"""
    SELECT model, if(confidence = 1, 9, floor(10 * confidence))::int AS band, count(*) AS review_count,
           avg(confidence) AS mean_confidence, {OVERALL_ACCURACY}
    FROM {REVIEWS} WHERE confidence BETWEEN 0 AND 1 GROUP BY model, band"""

EVALUATE_LEVEL_KNN = _variant_scores(
    usable_rows("holdout_orgs"),
    cascade=f"{cascade()} SELECT * FROM answers",
    word_only=stage_predictions(level_neighbours(words())),
)

EVALUATE_CONCEPT_KNN = _variant_scores(
    concept_usable_rows("holdout_orgs"),
    tuned=CONCEPT_KNN_PREDICT,
    base=concept_predictions(7, *PHRASES),
)

SAVED_NEIGHBOUR_MODEL_SCORES = _variant_scores(
    usable_rows("holdout_orgs"),
    concept_knn=CONCEPT_KNN_PREDICT,
    level_knn=f"{cascade()} SELECT * FROM answers",
)


def threshold_sweep(word_terms: str, char_terms: str) -> str:
    """Build a query scoring the cascade on the holdout set for each k and threshold, using the given terms per stage."""

    def build_predictions_by_k(neighbours: str) -> str:
        return " UNION ALL ".join(
            f"SELECT {k} AS k, * FROM {stage_predictions(f'(SELECT * FROM {neighbours} WHERE place <= {k})')}"
            for k in (3, 5, 7, 9)
        )

    return f"""
        WITH by_words AS MATERIALIZED {level_neighbours(word_terms, 9)},
        by_chars AS MATERIALIZED {level_neighbours(char_terms, 9)},
        first_stage AS (
            SELECT *, round(confidence, 9) <= min_conf_pct / 100 AS is_unsure
            FROM (SELECT *, unnest(range(35, 55, 2))::int AS min_conf_pct FROM ({build_predictions_by_k("by_words")}))
        ), answers AS (
            SELECT * FROM first_stage WHERE NOT is_unsure
            UNION ALL
            SELECT second_stage.*, min_conf_pct, is_unsure
            FROM ({build_predictions_by_k("by_chars")}) AS second_stage JOIN first_stage USING (row_id, k) WHERE is_unsure
        )
        SELECT k, min_conf_pct, count(*) FILTER (is_unsure) AS char_rows, {OVERALL_ACCURACY},
               avg(confidence) AS mean_confidence
        FROM answers JOIN {usable_rows("holdout_orgs")} USING (row_id) GROUP BY k, min_conf_pct"""


CASCADE_THRESHOLD_SWEEP = threshold_sweep(words(), chars())

LEAKAGE_ACCURACY_GAP = f"""
    {cascade()}, seen AS MATERIALIZED {keyed_rows()}
    SELECT CASE WHEN oc_id IN (SELECT oc_id FROM seen) THEN 'same_concept'
                WHEN normalized IN (SELECT normalized FROM seen) THEN 'same_name' ELSE 'unseen' END AS exposure,
           count(*) AS test_rows, {LEVEL_ACCURACIES}, avg(confidence) AS mean_confidence
    FROM answers JOIN {keyed_rows("holdout_orgs")} USING (row_id) GROUP BY exposure"""

AUDIT_HAND_LABELS = f"""
    {cascade(usable_rows(), other_oids=True)}
    SELECT row_id, oid, business, grp, industry, pred_business, pred_grp, pred_industry, confidence, model_used,
           (business != pred_business)::int + (grp != pred_grp)::int + (industry != pred_industry)::int
               AS differing_levels
    FROM answers JOIN labeled_orgs USING (row_id) WHERE pred_business IS NOT NULL"""

_WITH_FREQUENT_TOKENS = f"""(
    SELECT word FROM stop_words
    UNION
    SELECT word
    FROM (SELECT unnest(list_distinct(regexp_extract_all(expanded, '[a-z0-9_-]+'))) AS word FROM {keyed_rows()})
    WHERE word NOT IN {INFORMATIVE_WORDS} GROUP BY word HAVING 100 * count(*) > (SELECT count(*) FROM {usable_rows()}))"""
_PREPROCESSING_VARIANTS = {
    "standard": {},
    "no_legal_forms": {"style": replace(FULL, legal_forms={})},
    "no_abbreviations": {"style": replace(FULL, abbreviations={})},
    "no_flags": {"style": replace(FULL, flags={})},
    "no_stop_words": {"stop_words": "(FROM stop_words LIMIT 0)"},
    "frequent_stop_words": {"stop_words": "longer_list"},
}


def _preprocessing_trial(name: str) -> str:
    train = with_text(usable_rows(), **_PREPROCESSING_VARIANTS[name])
    group_count = f"(SELECT count(DISTINCT coalesce('c' || oc_id, 'n' || normalized)) FROM {train})"
    cascade_ctes = cascade(usable_rows("holdout_orgs"), **_PREPROCESSING_VARIANTS[name])
    return f"({cascade_ctes} SELECT '{name}' AS preparation, {group_count} AS group_count, * FROM answers)"


COMPARE_PREPROCESSING = f"""
    WITH longer_list AS MATERIALIZED {_WITH_FREQUENT_TOKENS}, trials AS (
        SELECT *, [pred_business, pred_grp, pred_industry] AS answer,
               max(answer) FILTER (preparation = 'standard') OVER (PARTITION BY row_id) AS standard_answer
        FROM ({" UNION ALL ".join(map(_preprocessing_trial, _PREPROCESSING_VARIANTS))})
    )
    SELECT preparation, group_count, {OVERALL_ACCURACY}, avg(confidence) AS mean_confidence,
           count(*) FILTER (answer != standard_answer) AS changed_rows
    FROM trials JOIN holdout_orgs USING (row_id) WHERE group_count > 0 GROUP BY preparation, group_count"""
