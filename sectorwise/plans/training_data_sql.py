"""DuckDB SQL equivalents of the plans in :mod:`sectorwise.plans.training_data`."""

from sectorwise.functions.lexicon import COMMON_WORDS
from sectorwise.plans.name_text_sql import flag_list, with_text

_NOT_UNCODED = "('Uncoded' IN (business, grp, industry)) IS NOT TRUE"
_IS_USABLE = (
    "(name_org IS NOT NULL AND ('Uncoded' IN (business, grp, industry)) IS FALSE)"
)

LEVEL = "unnest(['Business', 'Group', 'Industry']) AS level"
LABEL = "unnest([business, grp, industry])"


def usable_rows(table: str = "labeled_orgs") -> str:
    return f"(SELECT * FROM {table} WHERE {_IS_USABLE})"


def concept_usable_rows(table: str = "labeled_orgs") -> str:
    return f"(SELECT * FROM {table} WHERE {_IS_USABLE} AND oc_id IS NOT NULL)"


FILTER_TRAINING_ROWS = f"""
    SELECT row_id, name_org, oc_id, business, grp, industry,
           {_IS_USABLE} AS usable, usable AND oc_id IS NOT NULL AS concept_usable
    FROM labeled_orgs WHERE {_NOT_UNCODED}"""

PROFILE_DATASET = f"""
    SELECT (SELECT count(*) FROM labeled_orgs) AS total_rows, count(*) AS usable_rows,
           count(oc_id) AS with_concept, count(*) - count(oc_id) AS without_concept,
           count(DISTINCT oc_id) AS concept_count, count(DISTINCT business) AS business_count,
           count(DISTINCT grp) AS grp_count, count(DISTINCT industry) AS industry_count
    FROM {usable_rows()}"""

LABEL_FREQUENCIES = f"""
    SELECT level, label, count(*) AS row_count, count(DISTINCT oc_id) AS concept_count,
           count(*) / (SELECT count(*) FROM {usable_rows()}) AS share,
           (row_number() OVER (PARTITION BY level ORDER BY count(*) DESC, label))::int AS place
    FROM (SELECT oc_id, {LEVEL}, {LABEL} AS label FROM {usable_rows()})
    GROUP BY level, label"""

CONCEPT_LABEL_MAP = f"""
    SELECT oc_id, any_value(business ORDER BY row_id) AS business, any_value(grp ORDER BY row_id) AS grp,
           any_value(industry ORDER BY row_id) AS industry, count(*) AS row_count,
           row_number() OVER (ORDER BY count(*) DESC, oc_id) = 1 AS is_fallback
    FROM labeled_orgs WHERE name_org IS NOT NULL AND oc_id IS NOT NULL AND {_NOT_UNCODED}
    GROUP BY oc_id"""

WORD_INDUSTRY_SPREAD = f"""
    SELECT word, sum(size)::bigint AS row_count, count(*) AS industry_count,
           first(industry ORDER BY size DESC, industry) AS top_industry, max(size) / sum(size) AS top_industry_share
    FROM (SELECT word, industry, count(DISTINCT row_id) AS size
          FROM (SELECT *, unnest(regexp_split_to_array(normalized, '[ -]')) AS word FROM {with_text(usable_rows())})
          WHERE word != '' GROUP BY word, industry)
    GROUP BY word"""

COMMON_WORD_PROFILE = f"""
    SELECT word, coalesce(row_count, 0) AS row_count,
           coalesce(100 * row_count / (SELECT count(*) FROM {usable_rows()}), 0) AS row_pct,
           coalesce(industry_count, 0) AS industry_count, coalesce(top_industry_share, 0) AS top_industry_share
    FROM (SELECT unnest({list(COMMON_WORDS)}) AS word) LEFT JOIN ({WORD_INDUSTRY_SPREAD}) USING (word)"""

FEATURE_FLAG_PROFILE = f"""
    SELECT flag, industry, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY flag) AS share_of_flag,
           count(*) / max(industry_rows) AS share_of_industry
    FROM (SELECT industry, industry_rows, unnest({flag_list("name_org")}) AS flag
          FROM (SELECT *, count(*) OVER (PARTITION BY industry) AS industry_rows FROM {usable_rows()}))
    GROUP BY flag, industry"""
