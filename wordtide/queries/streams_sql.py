"""DuckDB reference queries for the final results of `streams`."""

from wordtide.queries.logs_sql import SEARCHES
from wordtide.queries.periodicals_sql import (
    DOCS,
    JSON_LINES_CTE,
    PER_MILLION,
    SUPPLIED_WORDS,
    grouped_counts,
    json_string,
    json_member,
    tokenize_ctes,
)
from wordtide.queries.text_sql import ENCODED_TEXTS_CTES, ENCODED_WORDS_CTE

_DISTINCT_TEXT_WORDS = tokenize_ctes("(SELECT DISTINCT * FROM texts)")
_PENDING_SUMMARIES = """
SELECT doc_id, (sum(freq) FILTER (word2_id IS NULL))::BIGINT AS nwords,
    coalesce(sum(freq) FILTER (word2_id IS NOT NULL), 0)::BIGINT AS nbigrams,
    count(*) FILTER (word2_id IS NULL) AS distinct_words
FROM encoded JOIN text_ids USING (doc_id) WHERE NOT completed GROUP BY doc_id"""

STREAM_INGEST = f"WITH {ENCODED_TEXTS_CTES} {_PENDING_SUMMARIES}"

STREAM_DISTINCT_TEXTS = (
    f"WITH {_DISTINCT_TEXT_WORDS}, {ENCODED_WORDS_CTE} {_PENDING_SUMMARIES}"
)

STREAM_FEATURE_COUNTS = f"""WITH {SUPPLIED_WORDS}
SELECT doc_id, sum(n)::BIGINT AS nwords, count(*) AS distinct_words,
    first(word_id ORDER BY n DESC, word_id) AS top_word_id
FROM (
    SELECT doc_id, word_id, sum(words.freq) AS n
    FROM words JOIN text_ids USING (filename) JOIN word_list USING (word) GROUP BY ALL)
GROUP BY doc_id"""

STREAM_WORD_TREND = f"""WITH {DOCS}, {_DISTINCT_TEXT_WORDS}
SELECT year, word_count, text_count, total_words, {PER_MILLION}
FROM {grouped_counts("year", "lower(word) = 'telegraph'", "filename IN (SELECT filename FROM texts)")}"""

STREAM_CATALOG_UPSERT = f"""WITH {JSON_LINES_CTE}
SELECT filename, line_no, {json_string(json_member("searchstring"))} AS searchstring,
    {json_string(json_member("title"))} AS title, count(*) OVER (PARTITION BY filename) AS n_versions
FROM accepted QUALIFY line_no = max(line_no) OVER (PARTITION BY filename)"""

STREAM_SEARCH_LOG = rf"""WITH {SEARCHES}
SELECT date_trunc('hour', timezone('UTC', try_strptime(
        regexp_extract(line, '^[^\[]*\[(\d\d/\w{{3}}/\d{{4}}(:\d\d){{3}} [+-]\d{{4}})\]', 1),
        '%d/%b/%Y:%H:%M:%S %z'))) AS hour_start,
    corpus, count(*) AS n_searches, count(DISTINCT ip) AS n_clients
FROM searches GROUP BY ALL"""
