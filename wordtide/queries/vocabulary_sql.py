"""DuckDB reference queries for `vocabulary`. Stems are tested with a reference stemmer instead."""

from wordtide.queries.periodicals_sql import (
    SUPPLIED_WORDS,
    folded_key,
    tokenize_ctes,
    vocabulary,
)

BUILD_VOCABULARY = f"WITH {tokenize_ctes()}, {vocabulary()} SELECT * FROM vocabulary"

VOCABULARY_FROM_COUNTS = (
    f"WITH {SUPPLIED_WORDS}, {vocabulary(None)} SELECT * FROM vocabulary"
)

EXTEND_VOCABULARY = f"""WITH {tokenize_ctes()},
seen AS (SELECT word, count(*) AS n FROM words GROUP BY word),
unknown AS (
    SELECT *, row_number() OVER (ORDER BY n DESC, word DESC) AS place
    FROM seen ANTI JOIN word_list USING (word))
SELECT word, word_id, coalesce(n, 0) AS freq, false AS is_new
FROM word_list LEFT JOIN seen USING (word)
UNION ALL
SELECT word, place + (SELECT coalesce(max(word_id), 0) FROM word_list), n, true
FROM unknown WHERE place + (SELECT count(*) FROM word_list) <= 1000000"""

SEARCHABLE_VOCABULARY = f"""
SELECT word_id, word, lower(word) AS word_lower, {folded_key("word")} AS word_fold
FROM word_list WHERE length(word) <= 30 AND word_id <= 1500000"""
