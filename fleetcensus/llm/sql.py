"""DuckDB reference queries that produce the expected results for testing the exact jobs."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared
    JOIN sizes AS one ON one.doc_id = shared.doc_id
    JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * common >= 80 * (one.size + other.size - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM split
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM placed
),
starts AS (
    SELECT doc_id, word, place,
           place + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM passages
),
judged AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
