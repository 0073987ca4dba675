"""DuckDB reference queries for `text`."""

from wordtide.queries.periodicals_sql import (
    TOKENIZED_CTES,
    TOKENS,
    rate,
    tokenize_ctes,
    vocabulary,
)

TOKENIZE_CORPUS = (
    f"SELECT filename, {TOKENS} AS tokens, len(tokens) AS n_tokens FROM texts"
)

TOKENIZE_CUSTOM_PATTERN = r"""
SELECT token, count(*) AS freq, count(DISTINCT filename) AS n_files
FROM (
    SELECT filename, unnest(regexp_extract_all(text, '[\pL\pM]+(?:[-''’][\pL\pM]+)*')) AS token
    FROM texts)
GROUP BY token"""

DOC_UNIGRAM_COUNTS = f"""WITH {tokenize_ctes()}
SELECT filename, word, count(*) AS freq FROM words WHERE filename <> '' GROUP BY ALL"""

DOC_NGRAM_COUNTS = f"""WITH {tokenize_ctes()}
SELECT filename, gram_size, ngram, count(*) AS freq
FROM (
    SELECT filename, 2 AS gram_size, word1 || ' ' || word2 AS ngram FROM pairs
    UNION ALL
    SELECT filename, 3, unnest(tokens) || ' ' || unnest(tokens[2:]) || ' ' || unnest(tokens[3:])
    FROM tokenized)
WHERE filename <> '' AND ngram IS NOT NULL GROUP BY ALL"""

DOC_LENGTHS = f"""WITH {TOKENIZED_CTES}, {vocabulary(5000)}
SELECT filename, count(word) AS n_tokens, count(word_id) AS nwords,
    {rate("nwords", "n_tokens")} AS coverage
FROM docs LEFT JOIN words USING (filename) LEFT JOIN vocabulary USING (word) GROUP BY filename"""

ENCODED_WORDS_CTE = """encoded AS (
    SELECT doc_id, word_id AS word1_id, NULL::BIGINT AS word2_id, count(*) AS freq
    FROM words JOIN text_ids USING (filename) JOIN word_list USING (word) GROUP BY ALL
    UNION ALL
    SELECT doc_id, a.word_id, b.word_id, count(*)
    FROM pairs JOIN text_ids USING (filename)
    JOIN word_list a ON a.word = word1 JOIN word_list b ON b.word = word2 GROUP BY ALL)"""

ENCODED_TEXTS_CTES = f"{tokenize_ctes()},\n{ENCODED_WORDS_CTE}"

ENCODE_NGRAMS = f"WITH {ENCODED_TEXTS_CTES} SELECT * FROM encoded"
