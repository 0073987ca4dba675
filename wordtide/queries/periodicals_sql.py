"""Shared DuckDB SQL fragments for documents, tokenization, date parsing and JSON extraction.

The reference queries deliberately reuse no library code, so they can serve as test oracles.
"""

_WORD_CHARS = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}"
_TOKEN = (
    rf"(?i)\$?\p{{Nd}}+\.\p{{Nd}}+|[{_WORD_CHARS}]+''s|\$?\p{{Nd}}+"
    r"|(?:mr|ms|mrs|dr|prof|rev|rep|sen|st|sr|jr|ft|gen|adm|lt|col|etc)\."
    rf"|[a-gjx]#|[^{_WORD_CHARS}\p{{Z}}\t\n\r]|[{_WORD_CHARS}]+"
)
TOKENS = f"regexp_extract_all(coalesce(text, ''), '{_TOKEN}')"

_MONTHS = """['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
    'september', 'october', 'november', 'december']"""


def folded_key(word: str) -> str:
    """Return SQL for the case- and accent-insensitive match key of `word`."""
    return f"translate(lower({word}), 'àáâãäåçèéêëìíîïñòóôõöùúûüýÿ', 'aaaaaaceeeeiiiinooooouuuuyy')"


def with_date(relation: str, date_col: str = "pub_date") -> str:
    """Return a subquery that adds `parsed`, the timestamp parsed from `date_col`."""
    return rf"""(
    SELECT * EXCLUDE (t, iso, us, named, y, m, d),
        CASE WHEN y > 0 AND concat(iso.h) < '24' AND concat(iso.s) < '60' THEN try(make_timestamp(
            y, m, d, concat(0, iso.h)::INT, concat(0, iso.n)::INT, concat(0, iso.s)::INT))
        END AS parsed
    FROM (
        SELECT *, nullif(concat(iso.y, us.y, named.y), '')::INT AS y,
            CASE WHEN named.m <> '' THEN list_position(
                    [named.m IN (name, name[:3]) FOR name IN {_MONTHS}], true)
                ELSE coalesce(nullif(concat(iso.m, us.m), '')::INT, 1) END AS m,
            coalesce(nullif(concat(iso.d, us.d, named.d), '')::INT, 1) AS d
        FROM (
            SELECT *, trim({date_col}, ' ') AS t,
                regexp_extract(t,
                    '^(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](\d\d):(\d\d)(?::(\d\d))?Z?)?)?)?$',
                    ['y', 'm', 'd', 'h', 'n', 's']) AS iso,
                regexp_extract(t, '^(\d\d?)/(\d\d?)/(\d{{4}})$', ['m', 'd', 'y']) AS us,
                regexp_extract(regexp_replace(lower(t), '^(\d\d?) ([a-z]+) ', '\2 \1, '),
                    '^([a-z]+) (\d\d?), (\d{{4}})$', ['m', 'd', 'y']) AS named
            FROM {relation})))"""


def json_object(text: str) -> str:
    """Return SQL that parses `text` as a strict JSON object, as DuckDB allows trailing commas."""
    outside_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({outside_strings}, ',\s*[\]}}]|(?i:nan|inf)')
        THEN {text}::JSON END"""


def json_string(value: str) -> str:
    """Return SQL that extracts a JSON string as text, or null for other types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_text(value: str) -> str:
    """Return SQL that extracts a JSON scalar as text, or null for arrays and objects."""
    return f"""CASE WHEN json_type({value}) NOT IN ('ARRAY', 'OBJECT')
        THEN json_extract_string({value}, '$') END"""


def json_elements(value: str) -> str:
    """Return SQL that extracts a JSON array's elements, wrapping any other value in a list."""
    return f"""CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]')
        ELSE [{value}] END"""


def json_strings(value: str) -> str:
    """Return SQL that extracts only the string elements of a JSON value."""
    return f"""[json_extract_string(e, '$') FOR e IN {json_elements(value)}
        IF json_type(e) = 'VARCHAR']"""


def json_member(key: str, record: str = "record") -> str:
    """Return SQL that extracts the value for `key` from a JSON object."""
    return f"json_extract({record}, '$.{key}')"


def rate(numerator: str, denominator: str, scale: int = 1) -> str:
    """Return SQL for a ratio multiplied by `scale`, treating 0/0 as 0."""
    return f"if({numerator} = 0, 0, {scale} * {numerator} / nullif({denominator}, 0))"


DOCS = f"""docs AS (
    SELECT *, year(parsed) AS year, row_number() OVER (ORDER BY line_no) AS position
    FROM {with_date('''(
        SELECT * FROM catalog_records WHERE filename <> ''
        QUALIFY line_no = min(line_no) OVER (PARTITION BY filename))''')})"""

SUPPLIED_WORDS = """words AS (
    SELECT filename, ngram AS word, freq FROM feature_counts
    WHERE filename <> '' AND ngram <> '' AND NOT contains(ngram, ' ') AND freq > 0)"""


def tokenize_ctes(relation: str = "texts") -> str:
    """Return CTEs that tokenize the texts in `relation` into `words` and `pairs` (bigrams)."""
    return f"""tokenized AS (SELECT filename, {TOKENS} AS tokens FROM {relation}),
words AS (SELECT filename, unnest(tokens) AS word, 1 AS freq FROM tokenized),
pairs AS (
    SELECT filename, unnest(tokens[:-2]) AS word1, unnest(tokens[2:]) AS word2, 1 AS freq
    FROM tokenized WHERE len(tokens) > 1)"""


WORD_COUNT_CTES = f"{DOCS},\n{SUPPLIED_WORDS}"
TOKENIZED_CTES = f"{DOCS},\n{tokenize_ctes()}"


def vocabulary(max_size: int | None = 1_000_000) -> str:
    """Return a CTE that assigns IDs to the most frequent `words`, by descending frequency."""
    return f"""vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY sum(freq) DESC, word DESC) AS word_id,
        sum(freq)::BIGINT AS freq
    FROM words GROUP BY word QUALIFY word_id <= {max_size or "word_id"})"""


def grouped_counts(
    groups: str, hit: str = "false", where: str = "true", table: str = "words"
) -> str:
    """Return SQL for word and document counts per group: `hit` matches in `table`, and totals."""
    return f"""(
    SELECT {groups}, coalesce(sum(hits), 0)::BIGINT AS word_count, count(hits) AS text_count,
        coalesce(sum(nwords), 0)::BIGINT AS total_words, count(*) AS total_texts
    FROM docs
    LEFT JOIN (SELECT filename, sum(freq) AS nwords FROM words GROUP BY ALL) USING (filename)
    LEFT JOIN (SELECT filename, sum(freq) AS hits FROM {table} WHERE {hit} GROUP BY ALL)
        USING (filename)
    WHERE {where} GROUP BY ALL)"""


PER_MILLION = f"{rate('word_count', 'total_words', 1_000_000)} AS words_per_million"
TEXT_PERCENT = f"{rate('text_count', 'total_texts', 100)} AS text_percent"
WORDS_RATIO = f"{rate('word_count', 'total_words')} AS words_ratio"
TEXT_RATIO = f"{rate('text_count', 'total_texts')} AS text_ratio"

JSON_LINES_CTE = f"""parsed_lines AS (
    SELECT line_no, {json_object("cleaned")} AS record
    FROM (SELECT line_no, translate(line, chr(9) || chr(10), '') AS cleaned FROM catalog_lines)),
accepted AS (
    SELECT *, {json_string(json_member("filename"))} AS filename FROM parsed_lines WHERE filename <> ''),
first_lines AS (
    SELECT * FROM accepted QUALIFY line_no = min(line_no) OVER (PARTITION BY filename))"""


def json_date_text(value: str) -> str:
    """Return SQL that extracts a date string from a JSON value, treating an integer as a year."""
    return f"""coalesce({json_string(value)},
        CASE WHEN regexp_full_match({value}::TEXT, '[0-9]{{1,4}}')
            THEN lpad({value}::TEXT, 4, '0') END)"""


def json_scalar_text(value: str) -> str:
    """Return SQL that converts JSON to text for a single-valued field, joining arrays with `--`."""
    return f"list_aggregate([{json_text('e')} FOR e IN {json_elements(value)}], 'string_agg', '--')"
