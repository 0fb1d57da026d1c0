-- All ordered pairs of merged listings within 400 m, each listing paired with itself too.
-- uses: registry_merge
SELECT a.listing_id AS a, b.listing_id AS b,
    2 * 6371000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))
        AS distance_m
FROM registry_merge a JOIN registry_merge b ON b.lat BETWEEN a.lat - 0.004 AND a.lat + 0.004
WHERE distance_m <= 400
