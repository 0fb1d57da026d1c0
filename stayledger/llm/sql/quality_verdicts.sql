-- Each document's counts, held to fences around the bucketed quartiles of its group.
WITH split AS (
    SELECT doc_id, lang, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
    ) GROUP BY doc_id
), measures AS (
    SELECT doc_id, lang, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
), signals(place, signal, least_spread, checks_low, checks_high) AS (
    VALUES (1, 'length', 1.0, true, false), (2, 'word_length', 0.3, true, true),
        (3, 'symbols', 0.04, false, true), (4, 'duplicate_lines', 0.15, false, true),
        (5, 'repeated_words', 0.08, false, true)
), observed AS (
    SELECT *, 1.005::DOUBLE / 0.995::DOUBLE AS growth,
        if(value > 0, 2 * pow(growth, ceil(ln(value) / ln(growth))) / (growth + 1), 0) AS bucketed
    FROM (
        SELECT doc_id, lang, source, unnest(range(1, 6)) AS place,
            unnest([log2(n_words), word_chars / n_words, n_symbols / n_words,
                n_dup_lines / n_lines, n_repeat_words / n_words]) AS value
        FROM measures WHERE n_words > 0
    )
), compared AS (
    SELECT doc_id, place, value, CASE
        WHEN count(*) OVER own >= 100 THEN quantile_disc(bucketed, [0.25, 0.75]) OVER own
        WHEN count(*) OVER wider >= 100 THEN quantile_disc(bucketed, [0.25, 0.75]) OVER wider
        ELSE quantile_disc(bucketed, [0.25, 0.75]) OVER (PARTITION BY place) END AS quartiles
    FROM observed
    WINDOW own AS (PARTITION BY place, lang, source), wider AS (PARTITION BY place, lang)
), failures AS (
    SELECT doc_id, string_agg(signal, ',' ORDER BY place) AS failed
    FROM (
        SELECT *, 3 * greatest(quartiles[2] - quartiles[1], least_spread) AS margin
        FROM compared JOIN signals USING (place)
    )
    WHERE checks_low AND value < quartiles[1] - margin
        OR checks_high AND value > quartiles[2] + margin
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND failed IS NULL AS kept, coalesce(failed, '') AS failed_signals
FROM measures LEFT JOIN failures USING (doc_id)
