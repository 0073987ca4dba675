"""DuckDB SQL equivalents of the queries in `logs`.

Batch results are tested against individual requests instead.
"""

from wordtide.queries.periodicals_sql import (
    TOKENIZED_CTES,
    json_elements,
    json_object,
    json_string,
    json_strings,
    json_member,
)


def _join_limit_values(key: str) -> str:
    return f"coalesce(array_to_string({json_strings(json_member(key, 'limits'))}, ','), '')"


SEARCHES = rf"""decoded AS (
    SELECT line, try(url_decode(sent)) AS request
    FROM (
        SELECT line, regexp_extract(line, 'counts\.py/?\?query=([^ ]*)', 1) AS sent
        FROM access_log)
    WHERE regexp_full_match(sent, '([^%]|%[0-9a-fA-F]{{2}})+')),
series AS (
    SELECT *, unnest(listed) AS limits, generate_subscripts(listed, 1) AS series_no
    FROM (
        SELECT line, {json_object("request")} AS record,
            {json_elements(json_member("search_limits"))} AS listed
        FROM decoded)),
searches AS (
    SELECT line, split_part(line, ' ', 1) AS ip, series_no,
        coalesce({json_string(json_member("database"))}, '') AS corpus,
        coalesce({json_string(json_member("words_collation"))}, '') AS words_collation,
        {_join_limit_values("word")} AS words, {_join_limit_values("genre")} AS genres, {_join_limit_values("lang")} AS langs
    FROM series WHERE json_type(limits) = 'OBJECT')"""

LOGGED_TERM_REPORT = f"""WITH {TOKENIZED_CTES}, {SEARCHES},
asked AS (
    SELECT ip, unnest(list_distinct(
        [trim(regexp_replace(p, ' +', ' ', 'g'), ' ') FOR p IN split(lower(words), ',')])) AS term
    FROM searches),
held AS (
    SELECT term, count(*) AS n, count(DISTINCT filename) AS files
    FROM (
        SELECT filename, lower(word) AS term FROM words
        UNION ALL SELECT filename, lower(word1 || ' ' || word2) FROM pairs)
    SEMI JOIN docs USING (filename) GROUP BY term)
SELECT term, count(*) AS n_searches, count(DISTINCT ip) AS n_clients,
    CASE WHEN term NOT LIKE '% % %' THEN coalesce(n, 0) END AS word_count,
    CASE WHEN term NOT LIKE '% % %' THEN coalesce(files, 0) END AS text_count
FROM asked LEFT JOIN held USING (term) WHERE term <> '' GROUP BY term, n, files"""
