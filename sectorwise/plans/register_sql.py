"""DuckDB SQL equivalents of the queries in :mod:`sectorwise.plans.register`."""

_VALID_CODING = (
    "oid IS NOT NULL AND category_level IN ('Business', 'Group', 'Industry')"
)


def pivot_codings(codings: str, order_col: str = "row_id") -> str:
    return f"""
        SELECT oid,
               max(category) FILTER (category_level = 'Business') AS business,
               max(category) FILTER (category_level = 'Group') AS grp,
               max(category) FILTER (category_level = 'Industry') AS industry
        FROM (SELECT * FROM {codings} WHERE {_VALID_CODING}
              QUALIFY row_number() OVER (PARTITION BY oid, category_level ORDER BY {order_col}) = 1)
        GROUP BY oid HAVING count(category) > 0"""


PIVOT_CATEGORIES = pivot_codings("org_categories")

CATEGORY_CONFLICTS = f"""
    SELECT oid, category_level, count(*) AS codings,
           count(DISTINCT [category]) AS distinct_values,
           first(category ORDER BY row_id) AS kept_category,
           first(category ORDER BY row_id) FILTER (category != 'Uncoded') AS first_real_category,
           coalesce(kept_category, 'Uncoded') = 'Uncoded' AND first_real_category IS NOT NULL AS label_lost
    FROM org_categories WHERE {_VALID_CODING}
    GROUP BY oid, category_level HAVING distinct_values > 1"""

JOIN_ORG_CATEGORIES = f"""
    SELECT row_id, oid, name AS name_org, oc_id, business, grp, industry
    FROM organizations JOIN ({PIVOT_CATEGORIES}) USING (oid)"""

JOIN_ORG_CONCEPTS = """
    SELECT o.row_id, (row_number() OVER (PARTITION BY o.row_id ORDER BY c.row_id))::int AS match_no,
           o.oid, o.name AS name_org, o.oc_id,
           c.row_id AS concept_row_id, c.name AS name_concept, c.acronym, c.canon_oid
    FROM organizations AS o LEFT JOIN org_concepts AS c ON o.oc_id = c.oc_id"""

REGISTER_ATTRITION = f"""
    SELECT CASE WHEN p.oid IS NULL THEN 'no_labels'
                WHEN name IS NULL THEN 'null_name'
                WHEN business IS NULL OR grp IS NULL OR industry IS NULL THEN 'null_label'
                WHEN 'Uncoded' IN (business, grp, industry) THEN 'uncoded'
                WHEN oc_id IS NULL THEN 'usable_without_concept'
                ELSE 'usable_with_concept' END AS outcome,
           count(*) AS row_count, count(DISTINCT o.oid) AS oid_count,
           count(*) / (SELECT count(*) FROM organizations) AS share
    FROM organizations AS o LEFT JOIN ({PIVOT_CATEGORIES}) AS p ON o.oid = p.oid
    GROUP BY outcome"""

RESOLVE_MERGED_CONCEPTS = """
    WITH RECURSIVE merges AS (
        SELECT oc_id, first(merged_into ORDER BY row_id) AS target
        FROM org_concepts WHERE oc_id IS NOT NULL GROUP BY oc_id
    ), walks AS (
        SELECT oc_id AS origin, [oc_id] AS path, target FROM merges
        UNION ALL
        SELECT origin, list_append(path, merges.oc_id), merges.target
        FROM walks JOIN merges ON merges.oc_id = walks.target
        WHERE NOT list_contains(path, merges.oc_id)
    ), ends AS (
        SELECT *, CASE WHEN target IS NULL OR target = path[-1] THEN 'resolved'
                       WHEN list_contains(path, target) THEN 'cycle'
                       ELSE 'dangling' END AS status
        FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY origin)
    )
    SELECT origin AS oc_id, if(status = 'cycle', NULL, path[-1]) AS final_oc_id,
           if(status = 'cycle', NULL, len(path) - 1)::int AS hops, status
    FROM ends"""

PIVOT_FOUND_LEVELS = """
    WITH deciding AS (
        SELECT oid, category_level, first(category ORDER BY row_id) AS decided
        FROM org_categories WHERE oid IS NOT NULL AND category_level IS NOT NULL
        GROUP BY oid, category_level HAVING decided IS NOT NULL
    ), levels AS (
        SELECT category_level, (row_number() OVER (ORDER BY category_level))::int AS column_no
        FROM deciding GROUP BY category_level
    )
    SELECT oid, category_level, column_no, decided AS category
    FROM (SELECT DISTINCT oid FROM deciding) CROSS JOIN levels LEFT JOIN deciding USING (oid, category_level)"""
