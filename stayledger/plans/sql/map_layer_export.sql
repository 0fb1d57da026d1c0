-- The count and extent of each city's features.
-- uses: registry_load, permit_status, street_line_segments
SELECT city, 'listings' AS layer, count(*) AS n_features,
    count(*) FILTER (status = 'unapproved') AS n_red,
    min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM registry_load JOIN permit_status USING (listing_id, city)
WHERE lat + lon IS NOT NULL GROUP BY city
UNION ALL
SELECT city, 'streets', count(DISTINCT (layer_id, feature_idx)), 0,
    min(least(lon1, lon2)), min(least(lat1, lat2)),
    max(greatest(lon1, lon2)), max(greatest(lat1, lat2))
FROM street_line_segments GROUP BY city
