"""DuckDB SQL equivalents of the queries in `filters`."""

from wordtide.queries.periodicals_sql import WORD_COUNT_CTES, grouped_counts, rate


def _group_sizes_sql(groups: str, where: str = "true") -> str:
    return f"""SELECT * EXCLUDE (word_count, text_count, total_words, total_texts),
    total_words AS word_count, total_texts AS text_count FROM {grouped_counts(groups, where=where)}"""


CATALOG_COUNTS = f"""WITH {WORD_COUNT_CTES}
SELECT *, word_count / text_count AS text_length FROM ({_group_sizes_sql("publication, lang")})"""

_FICTION = "lower(genre) = 'fiction'"

CORPUS_TOTALS = f"""WITH {WORD_COUNT_CTES}, said AS (SELECT * FROM docs LEFT JOIN words USING (filename))
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS request, coalesce(sum(freq), 0)::BIGINT AS word_count,
    count(DISTINCT filename) AS text_count FROM said WHERE {where}"""
    for name, where in {
        "all": "true",
        "fiction": _FICTION,
        "fiction_love": f"{_FICTION} AND lower(word) = 'love'",
        "unknown_word": "lower(word) = 'zzqx'",
    }.items()
)

FILTER_IN = f"WITH {WORD_COUNT_CTES} " + _group_sizes_sql(
    "genre, publication", "lower(genre) IN ('news', 'editorial') AND lower(lang) = 'en'"
)

FILTER_NOT_IN = f"WITH {WORD_COUNT_CTES} " + _group_sizes_sql(
    "genre, lang",
    """coalesce(lower(genre), '') NOT IN ('news', 'advertisement')
    AND lower(author) IS DISTINCT FROM 'anonymous'""",
)

FILTER_RANGE = f"WITH {WORD_COUNT_CTES} " + _group_sizes_sql(
    "issue",
    r"""regexp_full_match(issue, ' *[+-]?\d+(\.\d+)? *')
    AND try_cast(issue AS DOUBLE) BETWEEN 5 AND 40 AND year > 1860 AND year < 1925""",
)

FILTER_REGEX = f"WITH {WORD_COUNT_CTES} " + _group_sizes_sql(
    "publication", "regexp_matches(publication, '(?i)herald|observer|^the [a-m]')"
)

FILTER_BOOLEAN = f"WITH {WORD_COUNT_CTES} " + _group_sizes_sql(
    "genre, year",
    """lower(lang) IS DISTINCT FROM 'de' AND (lower(genre) = 'poetry' OR (year >= 1900 AND
    (lower(genre) IN ('fiction', 'review') OR (lower(author) = 'anonymous' AND pages > 4))))""",
)

FILTER_MULTIVALUED = f"WITH {WORD_COUNT_CTES} " + " UNION ALL ".join(
    _group_sizes_sql(
        f"'{name}' AS request, genre",
        f"len([s FOR s IN subjects IF lower(s) {operator} ('trade', 'shipping')]) > 0",
    )
    for name, operator in {"any_of": "IN", "other_than": "NOT IN"}.items()
)

COUNT_BY_MULTIVALUED = f"""WITH {WORD_COUNT_CTES}, sized AS {grouped_counts("filename")},
by_subject AS (
    SELECT subject, sum(total_words)::BIGINT AS word_count, count(*) AS text_count
    FROM (SELECT DISTINCT filename, unnest(subjects) AS subject FROM docs)
    JOIN sized USING (filename) WHERE subject IS NOT NULL GROUP BY subject)
SELECT *, 100 * text_count / (SELECT count(*) FROM docs) AS text_percent,
    {rate("word_count", "(SELECT sum(total_words) FROM sized)")} AS words_ratio
FROM by_subject"""
