-- The pages that are due and have no good response.
-- uses: checked_pages, search_tile_grid
WITH due AS (
    SELECT unnest((SELECT list(DISTINCT run_date) FROM search_pages)) AS run_date,
        area_id, tile_idx, NULL::VARCHAR AS page_cursor
    FROM search_tile_grid
    UNION
    SELECT run_date, area_id, tile_idx, next_cursor
    FROM checked_pages WHERE is_ok AND next_cursor IS NOT NULL
)
SELECT due.*, tile.city, ne_lat, ne_lon, sw_lat, sw_lon, count(fetch_id) AS n_failed
FROM due
JOIN search_tile_grid tile ON tile.area_id = due.area_id AND tile.tile_idx = due.tile_idx
LEFT JOIN checked_pages page ON page.run_date = due.run_date AND page.area_id = due.area_id
    AND page.tile_idx = due.tile_idx AND page.page_cursor IS NOT DISTINCT FROM due.page_cursor
GROUP BY ALL HAVING count(*) FILTER (is_ok) = 0
