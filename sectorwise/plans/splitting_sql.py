"""DuckDB SQL equivalents of the plans in :mod:`sectorwise.plans.splitting`, excluding the pseudo-random splits."""

from sectorwise.plans.name_text_sql import with_text
from sectorwise.plans.training_data_sql import usable_rows


def keyed_rows(table: str = "labeled_orgs") -> str:
    """Return a subquery that selects a table's usable rows with their text columns and ``group_key``."""
    group_key = "if(oc_id IS NULL, 'name::' || normalized, 'concept::' || oc_id)"
    return f"(SELECT *, {group_key} AS group_key FROM {with_text(usable_rows(table))})"


SPLIT_GROUP_KEYS = f"SELECT row_id, group_key, count(*) OVER (PARTITION BY group_key) AS group_size FROM {keyed_rows()}"

RARE_INDUSTRIES = f"""
    WITH keyed AS {keyed_rows()}, members AS (
        SELECT 'row' AS split_kind, row_id::text AS unit, row_id, industry FROM keyed WHERE oc_id IS NOT NULL
        UNION ALL SELECT 'concept', oc_id::text, row_id, industry FROM keyed WHERE oc_id IS NOT NULL
        UNION ALL SELECT 'group', group_key, row_id, industry FROM keyed
    )
    SELECT split_kind, industry, count(*) FILTER (is_first) AS unit_count, count(*) AS row_count,
           unit_count >= 2 AS kept
    FROM (SELECT *, row_id = min(row_id) OVER (PARTITION BY split_kind, unit) AS is_first FROM members)
    GROUP BY split_kind, industry"""

SPLIT_OVERLAP = f"""
    WITH keys AS (
        SELECT is_test, unnest(['concept', 'group', 'name']) AS key_kind,
               unnest([oc_id::text, group_key, normalized]) AS key
        FROM (SELECT false AS is_test, * FROM {keyed_rows()} UNION ALL SELECT true, * FROM {keyed_rows("holdout_orgs")})
    ), marked AS (
        SELECT *, is_test AND NOT bool_and(is_test) OVER (PARTITION BY key_kind, key) AS is_leaked FROM keys
    )
    SELECT key_kind, count(DISTINCT key) FILTER (NOT is_test) AS train_keys,
           count(DISTINCT key) FILTER (is_test) AS test_keys, count(DISTINCT key) FILTER (is_leaked) AS shared_keys,
           count(key) FILTER (is_leaked) AS leaked_test_rows
    FROM (SELECT unnest(['concept', 'group', 'name']) AS key_kind) LEFT JOIN marked USING (key_kind)
    GROUP BY key_kind"""

MIXED_LABEL_GROUPS = f"""
    SELECT group_key, count(*) AS row_count, count(DISTINCT business) AS business_count,
           count(DISTINCT grp) AS grp_count, count(DISTINCT industry) AS industry_count,
           first(industry ORDER BY row_id) AS first_industry,
           first(industry ORDER BY alike DESC, industry) AS top_industry,
           count(*) - first(alike ORDER BY row_id) AS dissenting_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY group_key, industry) AS alike FROM {keyed_rows()})
    GROUP BY group_key HAVING greatest(business_count, grp_count, industry_count) > 1"""

LINKED_SPLIT_GROUPS = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT row_id, oc_id, normalized,
               if(group_key = 'name::', row_id, min(row_id) OVER (PARTITION BY group_key)) AS node
        FROM {keyed_rows()}
    ), links AS MATERIALIZED (
        SELECT DISTINCT a.node, b.node AS other FROM nodes AS a JOIN nodes AS b USING (normalized)
        WHERE normalized != ''
    ), reached AS (
        SELECT node, node AS source FROM nodes
        UNION SELECT other, source FROM reached JOIN links USING (node) WHERE source < other
    )
    SELECT row_id, group_id, count(*) OVER (PARTITION BY group_id) AS row_count,
           count(DISTINCT oc_id) OVER (PARTITION BY group_id) AS concept_count
    FROM nodes JOIN (SELECT node, min(source) AS group_id FROM reached GROUP BY node) USING (node)"""
