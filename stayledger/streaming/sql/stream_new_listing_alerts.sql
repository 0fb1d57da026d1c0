-- The earliest sighting of each unknown listing against every zone's edges.
-- uses: registry_load, search_sightings, checked_pages, boundary_edges
WITH alerts AS (
    SELECT listing_id, make_timestamp(epoch_us(fetched_at)) AS first_seen_at, city, title, lat, lon
    FROM search_sightings JOIN checked_pages USING (fetch_id, city)
    ANTI JOIN registry_load USING (listing_id)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at, fetch_id, pos) = 1
), inside AS (
    SELECT listing_id
    FROM alerts JOIN boundary_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE layer = 'permit_zone'
    GROUP BY listing_id, boundary_id, polygon_no
    HAVING bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
            AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > lat) <> (y2 > lat)
            AND lon < x1 + (x2 - x1) * (lat - y1) / nullif(y2 - y1, 0)) % 2 = 1
)
SELECT *, CASE WHEN lat + lon IS NOT NULL THEN listing_id IN (FROM inside) END AS in_permit_zone
FROM alerts
