-- The local listings on good pages.
-- uses: checked_pages, listing_objects
WITH shown AS (
    SELECT *,
        try_cast((listing -> '$.coordinate.latitude')::VARCHAR AS DOUBLE) AS latitude,
        try_cast((listing -> '$.coordinate.longitude')::VARCHAR AS DOUBLE) AS longitude
    FROM checked_pages JOIN listing_objects USING (fetch_id)
    WHERE is_ok AND is_local
)
SELECT fetch_id, pos::INT AS pos, run_date, area_id, city, tile_idx, page_no,
    listing ->> '$.id' AS listing_id,
    CASE WHEN abs(latitude) <= 90 THEN latitude END AS lat,
    CASE WHEN abs(longitude) <= 180 THEN longitude END AS lon,
    nullif(listing ->> '$.roomTypeCategory', '') AS room_type,
    nullif(listing ->> '$.name', '') AS title,
    try_cast(regexp_extract(listing ->> '$.avgRatingLocalized', '\((\d{1,18})\)$', 1) AS BIGINT)
        AS review_count
FROM shown
