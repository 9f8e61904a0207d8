"""Independent DuckDB SQL reference implementations of selected queries, over the same tables."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[n + 1 : n + 5], ' ')
        FOR n IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM texts
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = node
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(node) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id
FROM sets
"""

# Omits the spans, because any earlier document containing a passage is a valid source.
REPEATED_PASSAGES = r"""
WITH words AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, len(passage) = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# Omits the record locations in the archives and the archive index.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT * EXCLUDE (response), if(response = page_id, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""
