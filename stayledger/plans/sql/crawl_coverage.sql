-- Effort and yield of each crawled tile.
-- uses: checked_pages, search_sightings
WITH effort AS (
    SELECT run_date, area_id, tile_idx, count(*) AS n_pages, count(*) FILTER (NOT is_ok) AS n_bad,
        sum(if(is_ok, n_results, 0))::BIGINT AS n_results
    FROM checked_pages GROUP BY ALL
), finds AS (
    SELECT run_date, area_id, tile_idx, count(*) AS n_sightings,
        count(DISTINCT listing_id) AS n_listings,
        count(DISTINCT listing_id) FILTER (n_tiles = 1) AS n_only_here
    FROM (
        SELECT *,
            count(DISTINCT (area_id, tile_idx)) OVER (PARTITION BY run_date, listing_id) AS n_tiles
        FROM search_sightings)
    GROUP BY ALL
)
SELECT effort.*, coalesce(n_sightings, 0) AS n_sightings, coalesce(n_listings, 0) AS n_listings,
    coalesce(n_only_here, 0) AS n_only_here
FROM effort LEFT JOIN finds USING (run_date, area_id, tile_idx)
