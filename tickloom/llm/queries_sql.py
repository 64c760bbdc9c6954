"""Brute-force DuckDB reference queries for the corpus jobs with exact results."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SHINGLE_CLASSES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 90 * (a.n + b.n - c.n)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT
    doc_id,
    coalesce(any_value(n), 0) AS n_shingles,
    min(target) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEAT_REMOVAL = f"""
WITH
worded AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER w AS passage
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, place + 12 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
