"""DuckDB reference queries for `trends`."""

from wordtide.queries.catalog_sql import CYCLES
from wordtide.queries.periodicals_sql import (
    WORD_COUNT_CTES,
    PER_MILLION,
    TEXT_PERCENT,
    TEXT_RATIO,
    TOKENIZED_CTES,
    TOKENS,
    WORDS_RATIO,
    folded_key,
    grouped_counts,
    rate,
)
from wordtide.queries.terms_sql import HIT_AGGREGATES


def comparison_counts_sql(
    groups: str, search_filter: str, comparison_filter: str, table: str = "words"
) -> str:
    """Build a subquery with the four base counts for each group that matches either filter."""
    return f"""(
    SELECT {groups},
        coalesce(sum(freq) FILTER ({search_filter}), 0)::BIGINT AS word_count,
        count(DISTINCT filename) FILTER ({search_filter}) AS text_count,
        coalesce(sum(freq) FILTER ({comparison_filter}), 0)::BIGINT AS total_words,
        count(DISTINCT filename) FILTER ({comparison_filter}) AS total_texts
    FROM docs JOIN {table} USING (filename) WHERE ({search_filter}) OR ({comparison_filter}) GROUP BY ALL)"""


def unigram_counts_by_group_sql(group_expr: str, search_filter: str = "true") -> str:
    """Build a subquery of counts by `parent` group and `unigram`, joined to the group totals."""
    return f"""(
    SELECT found.*, total_words, total_texts
    FROM (
        SELECT {group_expr} AS parent, lower(word) AS unigram, {HIT_AGGREGATES}
        FROM docs JOIN words USING (filename) WHERE {search_filter} GROUP BY ALL) found
    JOIN {grouped_counts(f"{group_expr} AS parent")} whole ON found.parent IS NOT DISTINCT FROM whole.parent)"""


_RAILWAY_FILTER = f"{folded_key('word')} = 'railway'"
_SUMS = "word_count + total_words AS sum_words, text_count + total_texts AS sum_texts"

WORDS_PER_MILLION_BY_YEAR = f"""WITH {TOKENIZED_CTES}
SELECT year, word_count, total_words, {PER_MILLION} FROM {grouped_counts("year", _RAILWAY_FILTER)}"""

ANSWER_COUNT_REQUEST = f"""WITH {WORD_COUNT_CTES}
SELECT *, {_SUMS}, {PER_MILLION}, {WORDS_RATIO}, {TEXT_PERCENT}, {TEXT_RATIO},
    {rate("word_count", "text_count")} AS hits_per_match, total_words / total_texts AS text_length,
    if(text_count = 0, 0, words_ratio * ln(total_texts / text_count)) AS tfidf
FROM {grouped_counts("genre", _RAILWAY_FILTER, "lower(lang) = 'en'")}"""

_NEW_SPELLING_FILTER = "lower(word) = 'harbor' AND lower(genre) = 'news'"
_OLD_SPELLING_FILTER = "lower(word) = 'harbour' AND lower(lang) = 'en'"

COMPARE_EXPLICIT = f"""WITH {WORD_COUNT_CTES}
SELECT *, {_SUMS}, {WORDS_RATIO}, {TEXT_RATIO}
FROM {comparison_counts_sql("year", _NEW_SPELLING_FILTER, _OLD_SPELLING_FILTER)}"""

_LIBERTY_FILTER = "lower(word) = 'liberty'"

COMPARE_STARRED_LIMIT = f"""WITH {WORD_COUNT_CTES}
SELECT *, {WORDS_RATIO}, {TEXT_PERCENT}
FROM {comparison_counts_sql("year", f"{_LIBERTY_FILTER} AND lower(genre) = 'editorial'", _LIBERTY_FILTER)}"""

COMPARE_STARRED_GROUP = f"""WITH {WORD_COUNT_CTES}
SELECT *, {TEXT_PERCENT}, {WORDS_RATIO} FROM (
    SELECT year, genre, g.total_words AS word_count, g.total_texts AS text_count,
        (sum(g.total_words) OVER (PARTITION BY year))::BIGINT AS total_words,
        (sum(g.total_texts) OVER (PARTITION BY year))::BIGINT AS total_texts
    FROM {grouped_counts("year, genre")} g)"""

MULTI_SERIES = f"WITH {WORD_COUNT_CTES} " + " UNION ALL ".join(
    f"""SELECT {series_no} AS series_no, year, word_count, text_count, {PER_MILLION}, {TEXT_PERCENT}
    FROM {grouped_counts("year", f"lower(word) IN ({terms})", doc_filter)}"""
    for series_no, terms, doc_filter in [
        (1, "'railway'", "true"),
        (2, "'canal'", "lower(lang) = 'en'"),
        (3, "'telegraph', 'courier'", "lower(genre) IN ('news', 'report')"),
    ]
)

MULTI_CORPUS = f"""WITH {WORD_COUNT_CTES},
said AS (
    SELECT 'supplied ' || filename AS document, lang, word, freq
    FROM docs LEFT JOIN words USING (filename)
    UNION ALL
    SELECT 'encoded ' || doc_id, lang, word, freq
    FROM text_ids LEFT JOIN docs USING (filename) LEFT JOIN (
        SELECT doc_id, word, c.freq FROM encoded_counts c JOIN word_list ON word_id = word1_id
        WHERE word2_id IS NULL AND c.freq > 0) USING (doc_id)
    WHERE completed
    UNION ALL
    SELECT 'prose ' || doc_id, lang, word, (word IS NOT NULL)::INT
    FROM (SELECT doc_id, lang, unnest(list_append({TOKENS}, NULL)) AS word FROM documents))
SELECT lang, coalesce(sum(freq) FILTER (lower(word) = 'the'), 0)::BIGINT AS word_count,
    count(DISTINCT document) FILTER (lower(word) = 'the') AS text_count,
    coalesce(sum(freq), 0)::BIGINT AS total_words, count(DISTINCT document) AS total_texts,
    {PER_MILLION}
FROM said GROUP BY lang"""

WORD_YEAR_TABLE = f"""WITH {WORD_COUNT_CTES}
SELECT unigram, parent AS year, word_count, text_count, {PER_MILLION}, {TEXT_PERCENT}
FROM {unigram_counts_by_group_sql("year")}"""

SEASONAL_USAGE = f"""WITH {WORD_COUNT_CTES}
SELECT parent AS month_year, unigram, word_count, text_count, {PER_MILLION},
    word_count / text_count AS hits_per_match
FROM {unigram_counts_by_group_sql(CYCLES["month_year"], "lower(word) IN ('harvest', 'snow', 'blossom')")}"""

TIME_OF_DAY = f"""WITH {WORD_COUNT_CTES}
SELECT pub_date_hour_day, word_count, text_count, {PER_MILLION}
FROM {grouped_counts("hour(parsed) AS pub_date_hour_day", "lower(word) = 'telegraph'")}"""
