-- Every listing without a number against every segment in its band of latitude.
-- uses: registry_load, street_line_segments
WITH unknown AS (
    FROM registry_load WHERE street_number IS NULL AND lat + lon IS NOT NULL
), planar AS (
    SELECT listing_id, layer_id, feature_idx, segment.street_name,
        (lon1 - lon) * 111195 * cos(radians(lat)) AS x1, (lat1 - lat) * 111195 AS y1,
        (lon2 - lon) * 111195 * cos(radians(lat)) AS x2, (lat2 - lat) * 111195 AS y2
    FROM unknown JOIN street_line_segments segment
        ON lat BETWEEN least(lat1, lat2) - 0.002 AND greatest(lat1, lat2) + 0.002
), in_reach AS (
    SELECT listing_id, layer_id, feature_idx, street_name, min(CASE
        WHEN x1 * (x2 - x1) + y1 * (y2 - y1) >= 0 THEN sqrt(x1 ^ 2 + y1 ^ 2)
        WHEN x2 * (x2 - x1) + y2 * (y2 - y1) <= 0 THEN sqrt(x2 ^ 2 + y2 ^ 2)
        ELSE abs(x1 * y2 - x2 * y1) / sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) END) AS distance_m
    FROM planar GROUP BY ALL HAVING distance_m <= 200
), tied AS (
    FROM in_reach QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY listing_id) + 0.000001
)
SELECT listing_id, layer_id, feature_idx, tied.street_name, distance_m
FROM unknown LEFT JOIN tied USING (listing_id)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY layer_id, feature_idx) = 1
