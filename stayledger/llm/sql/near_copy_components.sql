-- All pairs of documents that share a shingle, and the smallest id that their links reach.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 3, sign(len(words))) + 1)]) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
