"""DuckDB SQL equivalents of the queries in `exports`."""

from wordtide.queries.periodicals_sql import WORD_COUNT_CTES, DOCS, grouped_counts

_EXPORTED = (
    "position filename searchstring title author publication genre lang issue acquired pages "
    "price year"
).split()


def _sanitize_tsv_value(value: str) -> str:
    return rf"regexp_replace(coalesce({value}::TEXT, ''), '[\t\r\n]', ' ', 'g')"


def _escape_tsv_value(value: str) -> str:
    return rf"regexp_replace(coalesce({value}, ''), '[\\\t\r\n]', '\\\0', 'g')"


EXPORT_CATALOG = f"""WITH {DOCS}
SELECT 'catalog' AS output_name, concat_ws(chr(9), {", ".join(map(_sanitize_tsv_value, _EXPORTED))}) AS line
FROM docs
UNION ALL
SELECT 'subjects', position || chr(9) || {_sanitize_tsv_value("subject")}
FROM (SELECT position, unnest(subjects) AS subject FROM docs) WHERE subject IS NOT NULL"""

EXPORT_RESULT_TSV = f"""WITH {WORD_COUNT_CTES}
SELECT concat_ws(chr(9), 'publication', 'genre', 'word_count', 'text_count') AS tsv_record,
    true AS is_header
UNION ALL
SELECT concat_ws(chr(9), {_escape_tsv_value("publication")}, {_escape_tsv_value("genre")}, total_words, total_texts),
    false
FROM {grouped_counts("publication, genre")}"""

EXPORT_RESULT_JSON = f"""WITH {WORD_COUNT_CTES}
SELECT publication, '{{' || string_agg(
    printf('"%s":[%d,%d]', coalesce(year::TEXT, 'null'), word_count, text_count),
    ',' ORDER BY year NULLS LAST) || '}}' AS result_json
FROM {grouped_counts("publication, year", "lower(word) = 'trade'")}
WHERE word_count > 0 GROUP BY publication"""
