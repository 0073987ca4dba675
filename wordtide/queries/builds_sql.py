"""DuckDB SQL equivalents of the queries in `builds`."""

from wordtide.queries.catalog_sql import REGISTRY, ranked_categories
from wordtide.queries.keyness_sql import with_dunning_score
from wordtide.queries.periodicals_sql import (
    WORD_COUNT_CTES,
    DOCS,
    JSON_LINES_CTE,
    TOKENIZED_CTES,
    folded_key,
    grouped_counts,
    json_date_text,
    json_elements,
    json_scalar_text,
    json_text,
    json_member,
    vocabulary,
    with_date,
)
from wordtide.queries.text_sql import ENCODED_TEXTS_CTES

KEPT_COUNTS = f"""{vocabulary()},
kept_words AS (
    SELECT filename, count(*) AS nwords, count(DISTINCT word) AS distinct_words,
        max(word_id) AS max_word_id
    FROM words JOIN vocabulary USING (word) GROUP BY filename),
kept_pairs AS (
    SELECT filename, count(*) AS nbigrams, count(DISTINCT (word1, word2)) AS distinct_bigrams
    FROM pairs JOIN vocabulary a ON a.word = word1 JOIN vocabulary b ON b.word = word2
    GROUP BY filename)"""

BUILD_CORPUS = f"""WITH {TOKENIZED_CTES}, {KEPT_COUNTS}
SELECT filename, position AS doc_id, year, coalesce(nwords, 0) AS nwords,
    coalesce(distinct_words, 0) AS distinct_words, coalesce(nbigrams, 0) AS nbigrams,
    coalesce(distinct_bigrams, 0) AS distinct_bigrams, max_word_id
FROM docs LEFT JOIN kept_words USING (filename) LEFT JOIN kept_pairs USING (filename)"""

BUILD_FROM_FEATURE_COUNTS = f"""WITH {WORD_COUNT_CTES}, {vocabulary(None)},
counts AS (
    SELECT filename, word_id, sum(words.freq) AS n
    FROM words JOIN vocabulary USING (word) GROUP BY ALL)
SELECT filename, position AS doc_id, coalesce(sum(n), 0)::BIGINT AS nwords,
    count(word_id) AS distinct_words, first(word_id ORDER BY n DESC, word_id) AS top_word_id,
    max(word_id) AS max_word_id
FROM docs LEFT JOIN counts USING (filename) GROUP BY ALL"""

REBUILD_METADATA = f"""WITH {WORD_COUNT_CTES}, {JSON_LINES_CTE},
latest AS (
    SELECT filename, record, min(line_no) OVER (PARTITION BY filename) AS first_line FROM accepted
    QUALIFY line_no = max(line_no) OVER (PARTITION BY filename)),
changes AS (
    SELECT filename, first_line, {json_scalar_text(json_member("genre"))} AS genre, year(parsed) AS year
    FROM {with_date("latest", json_date_text(json_member("pub_date")))}),
stored AS {grouped_counts("filename, position, genre, year")}
SELECT filename, position AS doc_id, 'kept' AS outcome, genre, year, total_words AS nwords
FROM stored ANTI JOIN changes USING (filename)
UNION ALL
SELECT filename, position, 'replaced', changes.genre, changes.year, total_words
FROM stored JOIN changes USING (filename)
UNION ALL
SELECT filename, (SELECT count(*) FROM docs) + row_number() OVER (ORDER BY first_line),
    'inserted', genre, year, 0
FROM changes ANTI JOIN stored USING (filename)"""

_SINGLE_VALUED_FIELDS = ("author", "publication", "genre", "lang", "issue")

UPDATE_CATEGORY_RANKS = f"""WITH {DOCS}, {JSON_LINES_CTE},
changes AS (
    SELECT filename, {", ".join(f"{json_scalar_text(json_member(n))} AS {n}" for n in _SINGLE_VALUED_FIELDS)},
        [{json_text("e")} FOR e IN {json_elements(json_member("subjects"))}] AS subjects
    FROM accepted QUALIFY line_no = max(line_no) OVER (PARTITION BY filename)),
merged AS (
    SELECT * FROM changes UNION ALL BY NAME SELECT * FROM docs ANTI JOIN changes USING (filename))
SELECT field_name, category,
    coalesce(earlier.n_docs, 0) AS n_docs_before, earlier.category_id AS category_id_before,
    coalesce(later.n_docs, 0) AS n_docs, later.category_id
FROM {ranked_categories("docs")} earlier
FULL JOIN {ranked_categories("merged")} later USING (field_name, category)"""

APPEND_DOCUMENTS = f"""WITH {REGISTRY},
outcomes AS (
    SELECT filename, doc_id, CASE WHEN completed THEN 'kept'
        WHEN filename IN (SELECT filename FROM texts) THEN 'added' ELSE 'waiting' END AS outcome
    FROM registry),
fresh AS (
    WITH text_ids AS (SELECT * FROM outcomes WHERE outcome = 'added'), {ENCODED_TEXTS_CTES}
    SELECT * FROM encoded),
stored AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT c.* FROM encoded_counts c JOIN outcomes USING (doc_id) WHERE outcome <> 'added')
SELECT filename, doc_id, outcome,
    coalesce(sum(freq) FILTER (word2_id IS NULL), 0)::BIGINT AS nwords,
    coalesce(sum(freq) FILTER (word2_id IS NOT NULL), 0)::BIGINT AS nbigrams
FROM outcomes LEFT JOIN stored USING (doc_id) GROUP BY ALL"""

APPEND_FEATURE_COUNTS = f"""WITH {REGISTRY},
delivered AS (
    SELECT doc_id, word_id, f.freq,
        coalesce(f.freq > 0 AND word <> '' AND NOT contains(word, ' '), false) AS kept
    FROM feature_counts f JOIN registry USING (filename) LEFT JOIN word_list ON word = ngram),
added AS (
    SELECT doc_id, sum(freq) FILTER (kept) AS words, count(*) FILTER (NOT kept) AS dropped
    FROM delivered GROUP BY doc_id),
stored AS (
    SELECT doc_id, sum(freq) AS total, count(DISTINCT word_id) AS different
    FROM (
        SELECT doc_id, word_id, freq FROM delivered WHERE kept
        UNION ALL SELECT doc_id, word1_id, freq FROM encoded_counts WHERE word2_id IS NULL)
    GROUP BY doc_id)
SELECT filename, doc_id, coalesce(words, 0)::BIGINT AS added_words,
    coalesce(dropped, 0) AS dropped_rows, coalesce(total, 0)::BIGINT AS nwords,
    coalesce(different, 0) AS distinct_words
FROM registry LEFT JOIN added USING (doc_id) LEFT JOIN stored USING (doc_id)"""

STORED_WORD_TABLES = f"""WITH {TOKENIZED_CTES}, {vocabulary()},
used AS (
    SELECT filename, lower(author) = 'vanaboba, dalur' AS is_first, {folded_key("word")} AS unigram
    FROM docs JOIN words USING (filename) SEMI JOIN vocabulary USING (word)
    WHERE lower(author) IN ('vanaboba, dalur', 'wiloharu, hihis')),
compared AS (
    SELECT unigram, count(*) FILTER (is_first) AS word_count,
        count(*) FILTER (NOT is_first) AS total_words
    FROM used GROUP BY unigram)
SELECT 'documents' AS request, filename, unigram, count(*) AS word_count,
    (sum(count(*)) OVER (PARTITION BY filename))::BIGINT AS total_words,
    1000000 * word_count / total_words AS words_per_million, NULL::DOUBLE AS dunning
FROM used GROUP BY filename, unigram
UNION ALL
SELECT 'authors', NULL, unigram, word_count, total_words, NULL, dunning FROM {with_dunning_score("compared")}"""

STORED_PHRASE_TABLES = f"""WITH {TOKENIZED_CTES}, {vocabulary()},
compared AS (
    SELECT {folded_key("word1")} AS bigram1, {folded_key("word2")} AS bigram2,
        count(*) FILTER (lower(author) = 'vanaboba, dalur') AS word_count,
        count(*) FILTER (lower(author) = 'wiloharu, hihis') AS total_words
    FROM docs JOIN pairs USING (filename)
    JOIN vocabulary a ON a.word = word1 JOIN vocabulary b ON b.word = word2
    WHERE lower(author) IN ('vanaboba, dalur', 'wiloharu, hihis') GROUP BY ALL)
SELECT bigram1, bigram2, word_count, total_words, dunning FROM {with_dunning_score("compared")}"""

STORED_WORD_NEIGHBOURS = f"""WITH {TOKENIZED_CTES}, {vocabulary()},
kept AS (
    SELECT filename, genre, lower(word1) AS bigram1, lower(word2) AS bigram2
    FROM docs JOIN pairs USING (filename)
    JOIN vocabulary a ON a.word = word1 JOIN vocabulary b ON b.word = word2)
SELECT side, genre, bigram1, bigram2, count(*) AS word_count, count(DISTINCT filename) AS text_count
FROM (
    SELECT 'before' AS side, * FROM kept WHERE bigram2 = 'railway'
    UNION ALL SELECT 'after', * FROM kept WHERE bigram1 = 'railway')
GROUP BY ALL"""

WITHDRAW_DOCUMENTS = f"""WITH {TOKENIZED_CTES},
kept AS (
    SELECT built.*, author FROM ({BUILD_CORPUS}) built JOIN docs USING (filename)
    WHERE (lower(genre) = 'advertisement' OR docs.year >= 1930) IS NOT TRUE),
authors AS (
    SELECT author, row_number() OVER (ORDER BY count(*) DESC, author) AS author_id
    FROM kept WHERE author IS NOT NULL GROUP BY author)
SELECT filename, position AS doc_id, if(kept.doc_id IS NULL, 'withdrawn', 'kept') AS outcome,
    author_id, coalesce(nwords, 0) AS nwords, coalesce(nbigrams, 0) AS nbigrams, max_word_id
FROM docs LEFT JOIN kept USING (filename) LEFT JOIN authors ON authors.author = kept.author"""

PURGE_WITHDRAWALS = f"""WITH {DOCS}
SELECT filename, doc_id,
    if(lower(genre) = 'advertisement' OR docs.year >= 1930, 'withdrawn', 'kept') AS outcome,
    built.nwords AS nwords_before, if(outcome = 'kept', built.nwords, 0) AS nwords
FROM ({BUILD_CORPUS}) built JOIN docs USING (filename)"""
