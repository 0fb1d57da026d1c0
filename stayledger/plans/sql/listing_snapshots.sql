-- The last sighting of each listing in each run.
-- uses: search_sightings
SELECT run_date, listing_id, city, lat, lon, room_type, title, review_count,
    count(*) OVER (PARTITION BY run_date, listing_id) AS n_sightings
FROM search_sightings
QUALIFY row_number() OVER (PARTITION BY run_date, listing_id
    ORDER BY area_id DESC, tile_idx DESC, page_no DESC, fetch_id DESC, pos DESC) = 1
