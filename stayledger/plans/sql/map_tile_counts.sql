-- Every listing placed in its tile at each zoom.
-- uses: registry_load, permit_status
SELECT zoom::INT AS zoom, least(floor(2 ^ zoom * (lon + 180) / 360), 2 ^ zoom - 1)::INT AS tile_x,
    floor(2 ^ zoom * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2)::INT AS tile_y,
    count(*) AS n_listings, count(*) FILTER (status = 'approved') AS n_green,
    count(*) FILTER (status = 'unapproved') AS n_red,
    count(*) FILTER (status = 'unknown') AS n_gray, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM (
    SELECT lat, lon, status, unnest(range(15)) AS zoom
    FROM registry_load JOIN permit_status USING (listing_id)
    WHERE abs(lat) <= 85 AND lon IS NOT NULL)
GROUP BY 1, 2, 3
