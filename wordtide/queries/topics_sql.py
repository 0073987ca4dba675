"""DuckDB reference queries for `topics`. Trained models are tested on accuracy instead."""

from wordtide.queries.builds_sql import APPEND_DOCUMENTS
from wordtide.queries.periodicals_sql import WORD_COUNT_CTES, DOCS, tokenize_ctes
from wordtide.queries.terms_sql import HIT_AGGREGATES

COUNT_BY_TOPIC = f"""WITH {DOCS}
SELECT *, (sum(word_count) OVER (PARTITION BY year))::BIGINT AS total_words,
    word_count / total_words AS words_ratio
FROM (
    SELECT year, topic, {HIT_AGGREGATES}
    FROM topic_words JOIN text_ids USING (doc_id) JOIN docs USING (filename)
    WHERE freq > 0 GROUP BY ALL)"""

TOPIC_WORD_COUNTS = f"""WITH {DOCS}
SELECT *, 1000000 * word_count / sum(word_count) OVER (PARTITION BY topic) AS words_per_million
FROM (
    SELECT topic, lower(word) AS unigram, {HIT_AGGREGATES}
    FROM topic_words JOIN text_ids USING (doc_id) JOIN docs USING (filename)
    JOIN (SELECT word_id, word FROM word_list) USING (word_id)
    WHERE freq > 0 AND topic IN (2, 3, 4) AND lower(lang) = 'en' GROUP BY ALL)"""

_ITERATIONS = ",\n".join(f"""shares{step} AS MATERIALIZED (
    SELECT filename, topic, sum(freq * part) / sum(freq) AS share FROM (
        SELECT filename, topic, freq,
            share * p / sum(share * p) OVER (PARTITION BY filename, word) AS part
        FROM kept JOIN shares{step - 1} USING (filename, topic))
    GROUP BY ALL)""" for step in range(1, 11))


def _topic_inference_ctes(topic_words: str, word_counts: str) -> str:
    """Build CTEs deriving `model` from topic counts and `shares1`-`shares10` from word counts."""
    return f"""given AS (
    SELECT word, topic, sum(t.freq) AS n
    FROM {topic_words} t JOIN word_list USING (word_id) WHERE t.freq > 0 GROUP BY ALL),
model AS (
    SELECT word, topic,
        (coalesce(n, 0) + 0.01) / (total + 0.01 * (SELECT count(DISTINCT word) FROM given)) AS p
    FROM (
        SELECT DISTINCT word, unnest((SELECT list(DISTINCT topic) FROM given)) AS topic FROM given)
    JOIN (SELECT topic, sum(n) AS total FROM given GROUP BY topic) USING (topic)
    LEFT JOIN given USING (word, topic)),
kept AS MATERIALIZED (
    SELECT * FROM (SELECT filename, word, sum(freq) AS freq FROM {word_counts} GROUP BY ALL)
    JOIN model USING (word)),
shares0 AS (SELECT DISTINCT filename, topic, 1::DOUBLE AS share FROM kept),
{_ITERATIONS}"""


INFER_DOCUMENT_TOPICS = f"""WITH {WORD_COUNT_CTES},
{_topic_inference_ctes("topic_words", "words SEMI JOIN docs USING (filename)")}
SELECT * FROM shares10"""

_APPENDED_CTES = f"""outcomes AS ({APPEND_DOCUMENTS}),
added AS (SELECT * FROM texts JOIN outcomes USING (filename) WHERE outcome = 'added'),
supplied AS (SELECT * FROM topic_words SEMI JOIN text_ids USING (doc_id) WHERE freq > 0),
{tokenize_ctes("added")}, {_topic_inference_ctes("supplied", "words")},
stored AS (
    SELECT filename, word, topic,
        freq * share * p / sum(share * p) OVER (PARTITION BY filename, word) AS part
    FROM kept JOIN shares9 USING (filename, topic)
    UNION ALL
    SELECT filename, word, topic, supplied.freq
    FROM supplied JOIN word_list USING (word_id) JOIN outcomes USING (doc_id)
    WHERE outcome <> 'added')"""

APPEND_WITH_TOPICS = f"""WITH {_APPENDED_CTES},
cells AS (
    SELECT filename, outcome, unnest((SELECT list(DISTINCT topic) FROM given)) AS topic
    FROM outcomes SEMI JOIN stored USING (filename))
SELECT filename, topic, outcome, coalesce(sum(part), 0) AS word_count,
    coalesce(sum(part) FILTER (lower(word) = 'railway'), 0) AS hits
FROM cells LEFT JOIN stored USING (filename, topic) GROUP BY ALL"""

REFRESH_TOPIC_MODEL = f"""WITH {_APPENDED_CTES},
masses AS (
    SELECT word, topic, coalesce(sum(part), 0) + 0.01 AS mass
    FROM model LEFT JOIN stored USING (word, topic)
    WHERE word IN (SELECT word FROM stored) AND topic IN (SELECT topic FROM stored) GROUP BY ALL),
refreshed AS (
    SELECT word, topic, p AS weight_before,
        coalesce(mass / sum(mass) OVER (PARTITION BY topic), 0) AS weight
    FROM model LEFT JOIN masses USING (word, topic))
SELECT *, (weight_before * log2(2 * weight_before / (weight_before + weight))
    + if(weight > 0, weight * log2(2 * weight / (weight_before + weight)), 0)) / 2 AS drift
FROM refreshed"""
