-- Every run of words in a document against every window of a benchmark item.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND width > 0
), runs AS (
    SELECT doc_id, item_id, width, len(words) AS n_words,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, widths
), hits AS (
    SELECT found.doc_id, sought.item_id, unnest(range(found.start, found.start + found.width)) AS word
    FROM runs AS found JOIN runs AS sought USING (phrase)
    WHERE found.doc_id IS NOT NULL AND sought.doc_id IS NULL
        AND sought.width = least(sought.n_words, 10)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id::TEXT, ',' ORDER BY hits.item_id::TEXT), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
