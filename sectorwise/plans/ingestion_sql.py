"""DuckDB SQL equivalents of the queries in :mod:`sectorwise.plans.ingestion`."""

from sectorwise.functions.fields import NULL_MARKERS
from sectorwise.plans.register_sql import pivot_codings
from sectorwise.sources.extracts import CATEGORIES, CONCEPTS, ORGANIZATIONS, Extract

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^"\t][^\t]*|)\t'
_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]+"


def _null_if_marker(expr: str) -> str:
    return f"if({expr} IN {NULL_MARKERS}, NULL, {expr})"


_RECORD_CTES = rf"""
    lines AS (
        SELECT *, translate(decode(line, 'ignore'), chr(10) || chr(13), '') AS text,
               regexp_matches(text, '^\p{{Nd}}+\t') AS is_start
        FROM (SELECT 'organizations' AS kind, * FROM raw_org_lines
              UNION ALL SELECT 'categories', * FROM raw_category_lines
              UNION ALL SELECT 'concepts', * FROM raw_concept_lines)
    ), records AS (
        SELECT kind, min(line_id) AS record_id, file_name,
               row_number() OVER (PARTITION BY kind, file_name ORDER BY starts) AS record_no,
               string_agg(if(is_start, text, ' ' || regexp_replace(text, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')), ''
                          ORDER BY line_id) AS record_text,
               count(*) AS line_count, starts = 0 AS is_orphan,
               count(*) FILTER (try(decode(line)) IS NULL) AS invalid_lines
        FROM (SELECT *, sum(is_start::int) OVER (PARTITION BY kind, file_name ORDER BY line_id) AS starts FROM lines)
        GROUP BY kind, file_name, starts
    ), cut AS (
        SELECT *, if(kind = 'categories', 5, 12) AS width,
               [{_null_if_marker("field")} FOR field IN
                   [if(raw ^@ '"', replace(raw[2:-2], '""', '"'), raw)
                    FOR raw IN regexp_extract_all(record_text || chr(9), '{_FIELD_PATTERN}', 1)]] AS fields
        FROM records
    ), checked AS (
        SELECT *, CASE WHEN is_orphan THEN 'orphan'
                       WHEN NOT regexp_full_match(record_text || chr(9), '(?:{_FIELD_PATTERN})*') THEN 'quoting'
                       WHEN len(fields) > width THEN 'too_many_fields'
                       WHEN len([id FOR id IN [fields[1], if(kind = 'organizations', fields[11], NULL),
                                               if(kind = 'concepts', fields[4], NULL)]
                                 IF id IS NOT NULL AND (NOT regexp_full_match(id, '[+-]?[0-9]+')
                                                        OR try_cast(id AS bigint) IS NULL)]) > 0 THEN 'bad_id'
                  END AS reason
        FROM cut
    )"""


def _valid_records(extract: Extract) -> str:
    columns = [
        f"try_cast(fields[{position}] AS {'bigint' if name in extract.id_fields else 'text'}) AS {name}"
        for position, name in enumerate(extract.fields, 1)
    ]
    return f"(SELECT record_id, {', '.join(columns)} FROM checked WHERE kind = '{extract.kind}' AND reason IS NULL)"


CLEAN_EXTRACT_FILES = (
    f"WITH {_RECORD_CTES} SELECT * EXCLUDE (invalid_lines) FROM records"
)

SCAN_ORGANIZATIONS = (
    f"WITH {_RECORD_CTES} SELECT * FROM {_valid_records(ORGANIZATIONS)}"
)

SCAN_CATEGORIES = f"WITH {_RECORD_CTES} SELECT * FROM {_valid_records(CATEGORIES)}"

SCAN_CONCEPTS = f"WITH {_RECORD_CTES} SELECT record_id, oc_id, name, acronym, canon_oid FROM {_valid_records(CONCEPTS)}"

QUARANTINE_RECORDS = f"""
    WITH {_RECORD_CTES} SELECT kind, record_id, file_name, reason, record_text FROM checked WHERE reason IS NOT NULL"""

EXTRACT_LOAD_REPORT = f"""
    WITH {_RECORD_CTES}
    SELECT kind, file_name, sum(line_count)::bigint AS line_count, sum(invalid_lines)::bigint AS invalid_utf8_lines,
           count(*) AS record_count, count(*) FILTER (line_count > 1) AS joined_records,
           count(*) - count(reason) AS accepted, count(reason) AS rejected,
           count(*) FILTER (reason IS NULL AND len(fields) < width) AS padded
    FROM checked GROUP BY kind, file_name"""

PREPARE_DATASET = f"""
    WITH {_RECORD_CTES}
    SELECT row_number() OVER (ORDER BY o.record_id, c.record_id) - 1 AS row_id, o.oid, o.name AS name_org,
           o.oc_id, business, grp, industry, c.name AS name_concept, c.acronym, c.canon_oid
    FROM {_valid_records(ORGANIZATIONS)} AS o
    JOIN ({pivot_codings(_valid_records(CATEGORIES), "record_id")}) AS p ON o.oid = p.oid
    LEFT JOIN {_valid_records(CONCEPTS)} AS c ON o.oc_id = c.oc_id"""

_TEXT_COLUMNS = ("name_org", "business", "grp", "industry", "name_concept", "acronym")

PROCESSED_FILE_ROUND_TRIP = f"""
    SELECT * REPLACE ({", ".join(f"{_null_if_marker(name)} AS {name}" for name in _TEXT_COLUMNS)}) FROM labeled_orgs"""

UPSERT_ORGANIZATIONS = f"""
    WITH {_RECORD_CTES}
    SELECT oid, last(name ORDER BY is_new, position) AS name, last(oc_id ORDER BY is_new, position) AS oc_id,
           CASE WHEN bool_and(is_new) THEN 'delivered' WHEN bool_or(is_new) THEN 'both' ELSE 'stored' END AS origin
    FROM (SELECT oid, name, oc_id, false AS is_new, row_id AS position FROM organizations
          UNION ALL SELECT oid, name, oc_id, true, record_id FROM {_valid_records(ORGANIZATIONS)})
    GROUP BY oid"""


def _table_snapshot(
    table: str,
    extract: Extract,
    key_cols: str,
    value_cols: str,
    sort_order: str,
    with_delivery: bool,
) -> str:
    return f"""(
        SELECT {key_cols}, {value_cols}, position AS row_id
        FROM (SELECT {key_cols}, {value_cols}, false AS is_new, row_id AS position FROM {table}
              UNION ALL SELECT {key_cols}, {value_cols}, true, record_id FROM {_valid_records(extract)} WHERE {with_delivery})
        QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY is_new DESC, position {sort_order}) = 1)"""


def _processed_snapshot(with_delivery: bool) -> str:
    codings = _table_snapshot(
        "org_categories",
        CATEGORIES,
        "oid, category_level",
        "category",
        "ASC",
        with_delivery,
    )
    concepts = _table_snapshot(
        "org_concepts",
        CONCEPTS,
        "oc_id",
        "name, acronym, canon_oid",
        "ASC",
        with_delivery,
    )
    return f"""(
        SELECT oid, struct_pack(name_org := o.name, o.oc_id, business, grp, industry,
                                name_concept := c.name, acronym, canon_oid) AS shown
        FROM {_table_snapshot("organizations", ORGANIZATIONS, "oid", "name, oc_id", "DESC", with_delivery)} AS o
        JOIN ({pivot_codings(codings)}) USING (oid) LEFT JOIN {concepts} AS c ON o.oc_id = c.oc_id)"""


REFRESH_PROCESSED_TABLE = f"""
    WITH {_RECORD_CTES}, compared AS (
        SELECT oid, coalesce(later.shown, earlier.shown) AS latest,
               CASE WHEN earlier.oid IS NULL THEN 'added' WHEN later.oid IS NULL THEN 'removed'
                    WHEN earlier.shown IS DISTINCT FROM later.shown THEN 'changed' ELSE 'unchanged' END AS change
        FROM {_processed_snapshot(False)} AS earlier FULL JOIN {_processed_snapshot(True)} AS later USING (oid)
    )
    SELECT oid, change, latest.* FROM compared"""
