"""DuckDB SQL equivalents of the queries in `measures`."""

from wordtide.queries import periodicals_sql as shared
from wordtide.queries.periodicals_sql import (
    WORD_COUNT_CTES,
    folded_key,
    grouped_counts,
    rate,
)
from wordtide.queries.trends_sql import comparison_counts_sql


def _matches_word(word: str) -> str:
    return f"{folded_key('word')} = '{word}'"


WORD_COUNT = f"""WITH {WORD_COUNT_CTES}
SELECT author, word_count FROM {grouped_counts("author", _matches_word("liberty"))} WHERE word_count > 0"""

TEXT_COUNT = f"""WITH {WORD_COUNT_CTES}
SELECT publication, text_count FROM {grouped_counts("publication", _matches_word("fever"))} WHERE text_count > 0"""

COMPARE_DEFAULT = f"""WITH {WORD_COUNT_CTES}
SELECT year, word_count, total_words
FROM {grouped_counts("year", _matches_word("snow"), "lower(genre) = 'poetry'")}"""

WORDS_PER_MILLION = f"""WITH {WORD_COUNT_CTES}
SELECT publication, {shared.PER_MILLION} FROM {grouped_counts("publication", _matches_word("trade"))}"""

WORDS_RATIO = f"""WITH {WORD_COUNT_CTES}
SELECT year, {shared.WORDS_RATIO} FROM {comparison_counts_sql("year", _matches_word("railway"), _matches_word("canal"))}"""

TEXT_RATIO = f"""WITH {WORD_COUNT_CTES}
SELECT genre, {shared.TEXT_RATIO} FROM {comparison_counts_sql("genre", _matches_word("railway"), _matches_word("canal"))}"""

TOTAL_WORDS = f"""WITH {WORD_COUNT_CTES}
SELECT year, total_words FROM {grouped_counts("year", where="lower(genre) = 'news'")}"""

TOTAL_TEXTS = f"""WITH {WORD_COUNT_CTES}
SELECT year, total_texts FROM {grouped_counts("year", where="lower(genre) = 'letter'")}"""

SUM_WORDS = f"""WITH {WORD_COUNT_CTES}
SELECT year, word_count + total_words AS sum_words
FROM {comparison_counts_sql("year", _matches_word("harbor"), _matches_word("harbour"))}"""

SUM_TEXTS = f"""WITH {WORD_COUNT_CTES}
SELECT genre, text_count + total_texts AS sum_texts
FROM {comparison_counts_sql("genre", _matches_word("harbor"), _matches_word("harbour"))}"""

TEXT_PERCENT = f"""WITH {WORD_COUNT_CTES}
SELECT year, {shared.TEXT_PERCENT} FROM {grouped_counts("year", _matches_word("electric"))}"""

HITS_PER_MATCH = f"""WITH {WORD_COUNT_CTES}
SELECT genre, {rate("word_count", "text_count")} AS hits_per_match
FROM {grouped_counts("genre", _matches_word("harvest"))}"""

TEXT_LENGTH = f"""WITH {WORD_COUNT_CTES}
SELECT genre, lang, total_words / total_texts AS text_length FROM {grouped_counts("genre, lang")}"""
