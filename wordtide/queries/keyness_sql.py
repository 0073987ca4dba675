"""DuckDB SQL equivalents of the queries in `keyness`."""

from wordtide.queries.periodicals_sql import WORD_COUNT_CTES, TOKENIZED_CTES
from wordtide.queries.trends_sql import (
    comparison_counts_sql,
    unigram_counts_by_group_sql,
)

_DUNNING_SCORE = """if(a / c < b / d, -2, 2)
    * (a * ln(a / (c * ((a + b) / (c + d)))) + b * ln(b / (d * ((a + b) / (c + d)))))"""


def with_dunning_score(
    relation: str,
    target_col: str = "word_count",
    reference_col: str = "total_words",
    size_agg: str = "fsum",
) -> str:
    """Build a subquery adding `dunning`, the signed log-likelihood of target vs. reference."""
    return f"""(SELECT *, {_DUNNING_SCORE} AS dunning FROM (
    SELECT *, {size_agg}(a) OVER () AS c, {size_agg}(b) OVER () AS d FROM (
        SELECT *, greatest({target_col}::DOUBLE, 0.1) AS a, greatest({reference_col}::DOUBLE, 0.1) AS b FROM {relation})))"""


_UNIGRAM = "lower(word) AS unigram"
_PERIODS = ("year >= 1900", "year < 1900")

TFIDF = f"""WITH {WORD_COUNT_CTES}
SELECT parent AS genre, unigram, word_count, text_count,
    word_count / total_words * ln(total_texts / text_count) AS tfidf
FROM {unigram_counts_by_group_sql("genre")}"""

DUNNING_WORDS = f"""WITH {WORD_COUNT_CTES}
SELECT unigram, word_count, total_words, dunning
FROM {with_dunning_score(comparison_counts_sql(_UNIGRAM, "lower(genre) = 'fiction'", "lower(genre) = 'news'"))}"""

DUNNING_TEXTS = f"""WITH {WORD_COUNT_CTES}
SELECT unigram, text_count, total_texts, dunning AS dunning_texts
FROM {with_dunning_score(comparison_counts_sql(_UNIGRAM, *_PERIODS), "text_count", "total_texts", "max")}"""

COOCCURRING_WORDS = f"""WITH {WORD_COUNT_CTES},
marked AS (SELECT *, bool_or(lower(word) = 'fever') OVER (PARTITION BY filename) AS near FROM words)
SELECT unigram, word_count, text_count, total_words, total_texts,
    100 * text_count / total_texts AS text_percent, dunning
FROM {with_dunning_score(comparison_counts_sql(_UNIGRAM, "near", "true", "marked"))}"""

DISTINCTIVE_WORDS_BY_PUBLICATION = f"""WITH {WORD_COUNT_CTES},
inside AS (
    SELECT publication, {_UNIGRAM}, sum(freq)::BIGINT AS word_count
    FROM docs JOIN words USING (filename) GROUP BY ALL),
overall AS (SELECT unigram, sum(word_count)::BIGINT AS n FROM inside GROUP BY ALL),
compared AS (
    SELECT *, n - word_count AS total_words, word_count::DOUBLE AS a,
        greatest((n - word_count)::DOUBLE, 0.1) AS b
    FROM inside JOIN overall USING (unigram) WHERE publication IS NOT NULL),
sized AS (
    SELECT *, sum(a) OVER own + 0.1 * ((SELECT count(*) FROM overall) - count(*) OVER own) AS c,
        fsum(b) OVER own + ((SELECT sum(n) FROM overall) - sum(n) OVER own) AS d
    FROM compared WINDOW own AS (PARTITION BY publication))
SELECT publication, unigram,
    row_number() OVER (PARTITION BY publication ORDER BY dunning DESC, unigram) AS rank_no,
    word_count, total_words, dunning
FROM (SELECT *, {_DUNNING_SCORE} AS dunning FROM sized WHERE a / c > b / d) QUALIFY rank_no <= 10"""

PHRASE_CHANGE_BETWEEN_PERIODS = f"""WITH {TOKENIZED_CTES}
SELECT bigram1, bigram2, if(dunning > 0, 'rising', 'falling') AS direction,
    row_number() OVER (PARTITION BY dunning > 0 ORDER BY abs(dunning) DESC, bigram1, bigram2)
        AS rank_no,
    word_count, total_words, dunning
FROM {with_dunning_score(comparison_counts_sql("lower(word1) AS bigram1, lower(word2) AS bigram2", *_PERIODS, "pairs"))}
WHERE dunning <> 0 QUALIFY rank_no <= 100"""
