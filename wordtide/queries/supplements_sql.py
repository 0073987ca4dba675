"""DuckDB reference queries for `supplements`."""

from wordtide.queries.periodicals_sql import (
    WORD_COUNT_CTES,
    DOCS,
    PER_MILLION,
    grouped_counts,
    json_object,
    json_string,
    json_strings,
    json_text,
    json_member,
)

TSV_CELLS_CTES = """tsv AS (
    SELECT line_no, line, split(line, chr(9)) AS parts,
        first(split(line, chr(9))) OVER file AS header, row_number() OVER file AS place
    FROM supplement_lines WHERE file_path LIKE '%.tsv'
    WINDOW file AS (PARTITION BY file_path ORDER BY line_no)),
cells AS (
    SELECT line_no, column_no, header[1] AS key_field, nullif(parts[1], '') AS key_value,
        header[column_no] AS field_name, nullif(parts[column_no], '') AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM tsv)
    WHERE place > 1 AND line <> '' AND column_no > 1)"""


def _first_row_per_key_sql(source: str, join_key: str, *fields: str) -> str:
    pivot_exprs = ", ".join(
        f"max(cell) FILTER (field_name = '{name}') AS {name}" for name in fields
    )
    return f"""(
    SELECT key_value AS {join_key}, true AS covered, {pivot_exprs}
    FROM cells JOIN supplement_lines USING (line_no) WHERE file_path LIKE '{source}/%'
    GROUP BY key_value, line_no QUALIFY line_no = min(line_no) OVER (PARTITION BY key_value))"""


_SCANS = _first_row_per_key_sql(
    "scans", "filename", "library", "ocr_score", "paper_state"
)

ADD_METADATA_TSV = rf"""WITH {DOCS}, {TSV_CELLS_CTES}
SELECT filename, covered IS NOT NULL AS covered, library,
    CASE WHEN regexp_full_match(ocr_score, '\d+(\.\d+)?') THEN ocr_score::DOUBLE END AS ocr_score,
    paper_state
FROM docs LEFT JOIN {_SCANS} USING (filename)"""

_AUTHOR_TRAITS_CTES = rf"""authors AS (
    SELECT *, {json_string(json_member("author"))} AS author
    FROM (
        SELECT line_no, {json_object("line")} AS record
        FROM supplement_lines WHERE file_path LIKE 'authors/%.json')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY author)),
traits AS (
    SELECT filename, author, record IS NOT NULL AS covered,
        {json_string(json_member("gender"))} AS gender, {json_string(json_member("country"))} AS country,
        nullif(regexp_extract({json_text(json_member("birth_year"))}, '^\d{{1,4}}$'), '')::INT
            AS birth_year,
        list_sort(list_distinct({json_strings(json_member("occupations"))})) AS occupations
    FROM docs LEFT JOIN authors USING (author))"""

ADD_METADATA_JSON = f"WITH {DOCS}, {_AUTHOR_TRAITS_CTES} SELECT * FROM traits"

ATTACH_SUPPLEMENT_CHAIN = f"""WITH RECURSIVE {DOCS}, {TSV_CELLS_CTES},
links AS (
    SELECT * FROM cells
    QUALIFY cell IS NOT NULL AND row_number()
        OVER (PARTITION BY key_field, key_value, field_name ORDER BY line_no, column_no) = 1),
held AS (
    SELECT filename, 'filename' AS field_name, filename AS field_value, 0 AS depth,
        ['filename'] AS names
    FROM docs
    UNION ALL
    SELECT filename, l.field_name, arg_min(cell, (line_no, column_no)), depth + 1,
        names || list(l.field_name) OVER (PARTITION BY filename)
    FROM held h JOIN links l ON key_field = h.field_name AND key_value = field_value
    WHERE NOT list_contains(names, l.field_name) GROUP BY filename, l.field_name, depth, names)
SELECT filename, field_name, field_value, depth FROM held WHERE depth > 0"""

_DOCUMENT_COUNTS = grouped_counts("filename", hit="lower(word) IN ('mother', 'father')")
_SUMS = ", ".join(
    f"sum({name})::BIGINT AS {name}"
    for name in ("word_count", "text_count", "total_words", "total_texts")
)

USAGE_BY_AUTHOR_TRAITS = f"""WITH {WORD_COUNT_CTES}, {_AUTHOR_TRAITS_CTES}
SELECT *, {PER_MILLION} FROM (
    SELECT gender, occupation, {_SUMS}
    FROM (SELECT *, unnest(if(occupations = [], [NULL], occupations)) AS occupation FROM traits)
    JOIN {_DOCUMENT_COUNTS} USING (filename) GROUP BY ALL)"""

ATTACH_BY_DOCUMENT = f"""WITH {WORD_COUNT_CTES}, {TSV_CELLS_CTES}
SELECT paper_state, sum(total_words)::BIGINT AS word_count, count(*) AS text_count
FROM {grouped_counts("filename")} LEFT JOIN {_SCANS} USING (filename) GROUP BY ALL"""

ATTACH_BY_FIELD = f"""WITH {DOCS}, {TSV_CELLS_CTES}
SELECT funding, count(*) AS text_count
FROM docs LEFT JOIN {_SCANS} USING (filename)
LEFT JOIN {_first_row_per_key_sql("libraries", "library", "funding")} USING (library) GROUP BY ALL"""

ATTACH_BY_MULTIVALUED = f"""WITH {DOCS},
headings AS (
    SELECT * EXCLUDE (line_no) FROM subject_headings
    QUALIFY line_no = min(line_no) OVER (PARTITION BY subject)),
listed AS (SELECT filename, unnest(list_append(subjects, NULL)) AS subject FROM docs)
SELECT filename, count(DISTINCT headings.subject)::INT AS n_matched,
    list_sort(list_distinct(list(department))) AS departments,
    list_sort(list_distinct(list(shelf))) AS shelves,
    list_sort(list_distinct(flatten(list(audiences)))) AS audiences
FROM listed LEFT JOIN headings ON headings.subject = listed.subject GROUP BY filename"""
