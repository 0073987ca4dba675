"""DuckDB reference queries for `search`. Random samples are tested by their properties instead."""

from wordtide.queries.periodicals_sql import WORD_COUNT_CTES, TOKENIZED_CTES


def _scored_documents_sql(hits_sql: str) -> str:
    return f"""(
    SELECT *, 10000 * hits / nwords AS score
    FROM docs JOIN ({hits_sql}) USING (filename)
    JOIN (SELECT filename, sum(freq)::BIGINT AS nwords FROM words GROUP BY ALL) USING (filename))"""


def _top_documents_sql(table: str, hit: str, where: str = "true") -> str:
    hits_sql = f"SELECT filename, sum(freq)::BIGINT AS hits FROM {table} WHERE {hit} GROUP BY ALL"
    return f"""SELECT filename, row_number() OVER (ORDER BY score DESC, line_no) AS rank_no,
    searchstring, hits, nwords, score FROM {_scored_documents_sql(hits_sql)} WHERE {where} QUALIFY rank_no <= 100"""


SEARCH_DOCUMENTS = f"WITH {WORD_COUNT_CTES} " + _top_documents_sql(
    "words", "lower(word) IN ('telegraph', 'electric')", "lower(lang) = 'en'"
)

TOP_DOCUMENTS = f"WITH {TOKENIZED_CTES} " + _top_documents_sql(
    "pairs", "lower(word1 || ' ' || word2) = 'the railway'"
)

_HITS_PER_TERM = """SELECT filename, lower(word) AS term, sum(freq)::BIGINT AS hits
    FROM words WHERE term IN ('railway', 'canal') GROUP BY ALL"""

TOP_DOCUMENTS_PER_POINT = f"""WITH {WORD_COUNT_CTES}
SELECT term, year,
    row_number() OVER (PARTITION BY term, year ORDER BY score DESC, line_no) AS rank_no,
    filename, searchstring, hits, score
FROM {_scored_documents_sql(_HITS_PER_TERM)} WHERE year IS NOT NULL QUALIFY rank_no <= 5"""
