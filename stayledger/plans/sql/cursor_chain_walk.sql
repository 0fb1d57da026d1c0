-- Each tile's chain, walked one link at a time.
-- uses: checked_pages
WITH RECURSIVE links AS (
    SELECT run_date, area_id, tile_idx, page_cursor, next_cursor FROM checked_pages WHERE is_ok
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, area_id, tile_idx, page_cursor)
), walk AS (
    SELECT run_date, area_id, tile_idx, next_cursor, []::VARCHAR[] AS visited
    FROM links WHERE page_cursor IS NULL
    UNION ALL
    SELECT run_date, area_id, tile_idx, links.next_cursor, list_append(visited, page_cursor)
    FROM walk JOIN links USING (run_date, area_id, tile_idx)
    WHERE page_cursor = walk.next_cursor AND NOT list_contains(visited, page_cursor)
), ends AS (
    SELECT * FROM walk
    QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY run_date, area_id, tile_idx)
), tiles AS (
    SELECT run_date, area_id, tile_idx, count(DISTINCT [page_cursor]) FILTER (is_ok) AS n_links
    FROM checked_pages GROUP BY ALL
)
SELECT run_date, area_id, tile_idx,
    CASE WHEN visited IS NULL THEN 'not_started' WHEN next_cursor IS NULL THEN 'complete'
        WHEN list_contains(visited, next_cursor) THEN 'loop' ELSE 'broken' END AS outcome,
    next_cursor AS stop_cursor, coalesce(len(visited) + 1, 0) AS n_reached,
    n_links - n_reached AS n_orphans
FROM tiles LEFT JOIN ends USING (run_date, area_id, tile_idx)
