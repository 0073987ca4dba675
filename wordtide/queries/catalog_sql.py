"""DuckDB SQL equivalents of the queries in `catalog`."""

from wordtide.queries.periodicals_sql import (
    DOCS,
    JSON_LINES_CTE,
    TOKENS,
    json_date_text,
    json_elements,
    json_text,
    with_date,
)

AUDIT_CORPUS_INPUTS = f"""WITH {DOCS},
sent AS (
    SELECT filename, count(*) AS n, count(DISTINCT text) AS versions, sum(len({TOKENS})) AS tokens
    FROM texts WHERE filename <> '' GROUP BY filename),
entered AS (SELECT filename, count(*) AS n FROM catalog_records WHERE filename <> '' GROUP BY ALL)
SELECT * FROM (
    SELECT filename, unnest([
            CASE WHEN entered.n IS NULL THEN 'no_record' END,
            CASE WHEN sent.n IS NULL THEN 'no_text' END,
            CASE WHEN entered.n > 1 THEN 'repeated_record' END,
            CASE WHEN sent.n > 1 THEN 'repeated_text' END,
            CASE WHEN versions > 1 THEN 'conflicting_text' END,
            CASE WHEN tokens = 0 THEN 'no_tokens' END,
            CASE WHEN entered.n > 0 AND coalesce(searchstring, '') = '' THEN 'no_searchstring' END,
            CASE WHEN trim(pub_date, ' ') <> '' AND parsed IS NULL THEN 'bad_date' END
        ]) AS problem,
        coalesce(sent.n, 0) AS n_texts, coalesce(entered.n, 0) AS n_records
    FROM entered JOIN docs USING (filename) FULL JOIN sent USING (filename))
WHERE problem IS NOT NULL"""

REGISTRY = """registry AS (
    SELECT filename, doc_id, completed, false AS is_new FROM text_ids
    UNION ALL
    SELECT filename,
        (SELECT coalesce(max(doc_id), 0) FROM text_ids) + row_number() OVER (ORDER BY min(line_no)),
        false, true
    FROM catalog_records ANTI JOIN text_ids USING (filename)
    WHERE filename <> '' GROUP BY filename)"""

ASSIGN_DOC_IDS = f"WITH {REGISTRY} SELECT filename, doc_id, is_new FROM registry"

INFER_FIELDS = f"""WITH {JSON_LINES_CTE},
entries AS (
    SELECT field_name, json_extract(record, '/' || field_name) AS value
    FROM (SELECT record, unnest(json_keys(record)) AS field_name FROM accepted)),
items AS (
    SELECT field_name, json_type(value) = 'ARRAY' AS listed,
        unnest(list_append({json_elements("value")}, NULL)) AS item
    FROM entries WHERE field_name <> 'filename'),
judged AS (
    SELECT field_name, count(text) AS n_values, count(DISTINCT text) AS n_distinct,
        bool_or(listed) AS listed,
        bool_and(regexp_full_match(item::TEXT, '-?[0-9]+')) FILTER (text IS NOT NULL) AS integral
    FROM (SELECT *, {json_text("item")} AS text FROM items) GROUP BY field_name)
SELECT field_name,
    CASE WHEN field_name = 'searchstring' THEN 'searchstring'
        WHEN regexp_matches(field_name, 'date|time') AND n_values < 3 * n_distinct THEN 'time'
        ELSE 'categorical' END AS datatype,
    CASE WHEN field_name = 'searchstring' THEN 'text' WHEN integral THEN 'integer'
        ELSE 'character' END AS storage_type,
    field_name = 'searchstring' OR NOT listed AS is_unique, n_values, n_distinct
FROM judged"""

_DECLARED_VALUES = f"""{JSON_LINES_CTE},
declared AS (
    SELECT filename, d.*, json_extract(record, '/' || field_name) AS value
    FROM first_lines, field_descriptions d)"""

CONFORM_CATALOG = rf"""WITH {_DECLARED_VALUES},
listed AS (
    SELECT *,
        [t FOR t IN [{json_text("e")} FOR e IN {json_elements("value")}] IF t IS NOT NULL] AS ts
    FROM declared),
joined AS (
    SELECT *, if(is_unique AND len(ts) > 1, [array_to_string(ts, '--')], ts) AS given
    FROM listed),
typed AS (
    SELECT *, [CASE
        WHEN datatype = 'categorical' OR storage_type NOT IN ('integer', 'decimal') THEN t
        WHEN storage_type = 'integer' AND regexp_full_match(t, '[+-]?\d+')
            THEN try_cast(t AS BIGINT)::TEXT
        WHEN storage_type = 'decimal' AND regexp_full_match(t, '[+-]?\d+(\.\d+)?')
            THEN try_cast(t AS DECIMAL(9, 4))::TEXT END FOR t IN given] AS converted
    FROM joined)
SELECT filename, field_name, [t FOR t IN converted IF t IS NOT NULL] AS field_values,
    len(given) - list_count(converted) AS n_bad
FROM typed"""

_DAY_NUMBER = "(date_diff('day', DATE '1970-01-01', parsed::DATE) + 719528)"
_BUCKETS = {
    "year": "year(parsed)",
    "month": f"{_DAY_NUMBER} - day(parsed) + 1",
    "week": f"{_DAY_NUMBER} // 7 * 7",
    "day": _DAY_NUMBER,
}
CYCLES = {
    "day_year": "dayofyear(parsed)",
    "day_month": "day(parsed)",
    "day_week": "dayofweek(parsed)",
    "month_year": "[1, 32, 60, 91, 121, 152, 182, 213, 244, 274, 305, 335][month(parsed)]",
    "week_year": "dayofyear(parsed) // 7 * 7",
    "hour_day": "hour(parsed)",
    "minute_day": "60 * hour(parsed) + minute(parsed)",
}
_AXES = _BUCKETS | CYCLES
_AXIS_VALUE = (
    f"CASE axis {' '.join(f'WHEN {n!r} THEN {sql}' for n, sql in _AXES.items())} END"
)
_DERIVATIONS = f"""derivations AS (
    SELECT DISTINCT field_name, concat_ws('_', entry.resolution, entry.aggregate) AS axis
    FROM (SELECT *, unnest(derived) AS entry FROM field_descriptions WHERE datatype = 'time')
    WHERE axis IN {tuple(_AXES)})"""

PREPARE_CATALOG = f"""WITH {_DECLARED_VALUES}, {_DERIVATIONS}
SELECT filename, field_name || '_' || axis AS derived_field, {_AXIS_VALUE} AS derived_value
FROM {with_date("declared", json_date_text("value"))} JOIN derivations USING (field_name)"""

EXPLODE_MULTIVALUED = f"""WITH {_DECLARED_VALUES}
SELECT filename, field_name, element_no, {json_text("item")} AS element
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS element_no
    FROM (SELECT *, {json_elements("value")} AS items FROM declared WHERE NOT is_unique))
WHERE element IS NOT NULL"""


def ranked_categories(relation: str) -> str:
    """Build a subquery that ranks each field's categories by document count in `relation`."""
    return f"""(
    SELECT field_name, category, count(*) AS n_docs,
        row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) AS category_id
    FROM (
        SELECT filename, field_name, category
        FROM {relation} UNPIVOT (category FOR field_name IN (author, publication, genre, lang, issue))
        UNION SELECT filename, 'subjects', unnest(subjects) FROM {relation})
    WHERE category IS NOT NULL GROUP BY field_name, category)"""


_CATEGORIES = f"{DOCS}, categories AS {ranked_categories('docs')}"

RANK_CATEGORIES = f"WITH {_CATEGORIES} SELECT * FROM categories"

TOP_CATEGORIES = f"""WITH {_CATEGORIES}
SELECT field_name, category, n_docs, category_id AS rank_no
FROM categories WHERE n_docs > 20 AND category_id <= 500"""

PROFILE_FIELDS = f"""WITH {DOCS}, {_DERIVATIONS},
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::TEXT FROM catalog_records SEMI JOIN docs USING (line_no))
    ON COLUMNS(*) INTO NAME field_name VALUE cell),
measured AS (
    SELECT field_name || '_' || axis AS name, 'time' AS datatype, 'integer' AS storage_type,
        true AS is_unique, {_AXIS_VALUE} AS value
    FROM {with_date("(derivations LEFT JOIN cells USING (field_name))", "cell")}
    UNION ALL
    SELECT field_name, datatype, if(datatype = 'time', storage_type, 'character'), is_unique,
        CASE WHEN datatype = 'time' THEN try_cast(cell AS BIGINT) END
    FROM field_descriptions LEFT JOIN cells USING (field_name)
    WHERE datatype = 'categorical' OR (datatype = 'time' AND coalesce(len(derived), 0) = 0))
SELECT name AS field_name, datatype, storage_type, is_unique,
    min(value) FILTER (value > 0) AS min_value, max(value) FILTER (value > 0) AS max_value
FROM measured GROUP BY ALL"""

PARSE_DATES = f"SELECT line_no, parsed FROM {with_date('catalog_records')}"

DATE_BUCKETS = f"""WITH {DOCS}
SELECT filename, {", ".join(f"{sql} AS pub_date_{n}" for n, sql in _BUCKETS.items())} FROM docs"""

DATE_CYCLES = f"""WITH {DOCS}
SELECT filename, {", ".join(f"{sql} AS pub_date_{n}" for n, sql in CYCLES.items())} FROM docs"""
