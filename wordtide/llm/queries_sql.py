"""Brute-force DuckDB reference queries for the jobs in `queries` that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAYLOADS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS size, sha256(coalesce(html, '')) AS digest
        FROM pages
    ), holders AS (
        SELECT *, if(size >= 100, min(page_id) OVER (PARTITION BY digest), page_id) AS holder
        FROM payloads
    )
    SELECT page_id, size AS payload_bytes, digest AS payload_digest,
        if(holder = page_id, 'response', 'revisit') AS record_type,
        nullif(holder, page_id) AS refers_to
    FROM holders"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
        ) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), common AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n >= 80 * (x.size + y.size - n)
    ), reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, size AS n_shingles, min(other) AS component_id
    FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

PASSAGE_DEDUP_SQL = f"""
    WITH split AS (
        SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
            unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)])
                AS passage
        FROM split
    ), repeats AS (
        SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS starts
        FROM placed
    ), judged AS (
        SELECT *,
            bool_or(starts) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

COHESIVE_PHRASES_SQL = rf"""
    WITH clauses AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
            unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
        FROM documents
    ), occurrences AS (
        SELECT lang, unnest(flatten([
            [array_to_string(words[i:i + more], ' ') FOR i IN range(1, len(words) + 1 - more)]
            FOR more IN [0, 1, 2]])) AS phrase
        FROM clauses
    ), counts AS (
        SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
        FROM occurrences GROUP BY lang, phrase HAVING f >= 10
    ), cuts AS (
        SELECT *, unnest(range(1, len(words))) AS k FROM counts
    ), scored AS (
        SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, k,
            x.phrase AS head, y.phrase AS tail,
            (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
        FROM cuts c
        JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(c.words[:k], ' ')
        JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(c.words[k + 1:], ' ')
    ), absorbed AS (
        SELECT lang, head AS phrase FROM scored WHERE 100 * a >= 50 * l
        UNION SELECT lang, tail FROM scored WHERE 100 * a >= 50 * r
    ), weakest AS (
        SELECT * FROM scored ANTI JOIN absorbed USING (lang, phrase)
        QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY lang)
        USING (lang)
    QUALIFY rank <= 2000"""

_TERMS = rf"unnest(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

TOP_LEXICAL_MATCHES_SQL = f"""
    WITH postings AS (
        SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
            count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY doc_id, term
    ), totals AS (
        SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
    ), scores AS (
        SELECT item_id, doc_id, sum(
            floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms)))
        )::BIGINT AS score
        FROM (SELECT DISTINCT item_id, {_TERMS} AS term FROM benchmark)
        JOIN postings USING (term), totals GROUP BY ALL
    )
    SELECT item_id,
        row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
        doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 50"""
