"""DuckDB reference queries for `terms`. Stemming is tested against a reference stemmer instead."""

from wordtide.queries.periodicals_sql import (
    WORD_COUNT_CTES,
    PER_MILLION,
    TOKENIZED_CTES,
    folded_key,
    grouped_counts,
)

HIT_AGGREGATES = (
    "sum(freq)::BIGINT AS word_count, count(DISTINCT filename) AS text_count"
)

FILTER_WORD = f"""WITH {WORD_COUNT_CTES}
SELECT year, genre, {HIT_AGGREGATES} FROM docs JOIN words USING (filename)
WHERE lower(word) IN ('war', 'peace', 'zzqx') GROUP BY ALL"""

_PHRASE_FILTER = "lower(word1 || ' ' || word2) IN ('railway station', 'iron bridge')"

FILTER_PHRASE = f"""WITH {TOKENIZED_CTES}
SELECT year, word_count, text_count, {PER_MILLION}
FROM {grouped_counts("year", hit=_PHRASE_FILTER, table="pairs")}"""

FILTER_GRAM_POSITION = f"""WITH {TOKENIZED_CTES}
SELECT 'after_public' AS side, lower(word2) AS neighbour, {HIT_AGGREGATES}
FROM docs JOIN pairs USING (filename) WHERE lower(word1) = 'public' GROUP BY ALL
UNION ALL
SELECT 'before_railway', lower(word1), {HIT_AGGREGATES}
FROM docs JOIN pairs USING (filename) WHERE lower(word2) = 'railway' GROUP BY ALL"""

MATCH_CASE = f"WITH {WORD_COUNT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS words_collation, genre, {HIT_AGGREGATES}
    FROM docs JOIN words USING (filename) WHERE {predicate} GROUP BY ALL"""
    for name, predicate in {
        "Case_Sensitive": "word = 'Café'",
        "lowercase": "lower(word) = 'café'",
        "Case_Insensitive": f"{folded_key('word')} = 'cafe'",
    }.items()
)

_DOCUMENT_FILTER = """filename IN (SELECT filename FROM words WHERE lower(word) = 'harbor') AND
    filename IN (SELECT filename FROM pairs WHERE lower(word1 || ' ' || word2) = 'the railway')"""

DOCS_WITH_WORDS = f"""WITH {TOKENIZED_CTES}
SELECT *, {PER_MILLION} FROM {grouped_counts("genre", "lower(word) = 'telegraph'", _DOCUMENT_FILTER)}"""

GROUP_BY_UNIGRAM = f"""WITH {WORD_COUNT_CTES}
SELECT lang, {folded_key("word")} AS unigram, {HIT_AGGREGATES} FROM docs JOIN words USING (filename)
WHERE lower(genre) IN ('fiction', 'poetry') GROUP BY ALL"""

GROUP_BY_BIGRAM = f"""WITH {TOKENIZED_CTES}
SELECT ['both', 'first', 'second'][grouping(bigram1, bigram2) + 1] AS grouped_by,
    bigram1, bigram2, {HIT_AGGREGATES}
FROM (SELECT *, lower(word1) AS bigram1, lower(word2) AS bigram2 FROM pairs)
SEMI JOIN docs USING (filename)
GROUP BY GROUPING SETS ((bigram1, bigram2), (bigram1), (bigram2))"""
