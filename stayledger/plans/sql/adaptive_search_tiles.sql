-- Boxes quartered recursively, each tile carrying its own points.
-- uses: registry_load, listings_in_search_boxes
WITH RECURSIVE held AS (
    SELECT area_id, list({'lat': lat, 'lon': lon}) AS points
    FROM listings_in_search_boxes JOIN registry_load USING (listing_id) GROUP BY area_id
), tiles AS (
    SELECT area_id, '' AS tile_path, ne_lat, ne_lon, sw_lat, sw_lon, coalesce(points, []) AS points
    FROM search_areas LEFT JOIN held USING (area_id)
    UNION ALL
    SELECT area_id, tile_path || quarter,
        if(quarter >= 2, cut_lat, ne_lat), if(quarter % 2 = 1, cut_lon, ne_lon),
        if(quarter >= 2, sw_lat, cut_lat), if(quarter % 2 = 1, sw_lon, cut_lon),
        list_filter(points, lambda p: 2 * (p.lat < cut_lat)::INT + (p.lon < cut_lon)::INT = quarter)
    FROM (
        SELECT *, (ne_lat + sw_lat) / 2 AS cut_lat, (ne_lon + sw_lon) / 2 AS cut_lon,
            unnest([0, 1, 2, 3]) AS quarter
        FROM tiles WHERE tile_path = '' OR len(points) > 18 AND length(tile_path) < 10)
)
SELECT area_id, tile_path, length(tile_path)::INT AS depth, ne_lat, ne_lon, sw_lat, sw_lon,
    len(points) AS n_listings
FROM tiles WHERE tile_path <> '' AND (len(points) <= 18 OR length(tile_path) = 10)
