-- Status counts and the shoelace area of each valid neighborhood.
-- uses: boundary_rings, boundary_load, listing_boundaries, permit_status
WITH areas AS (
    SELECT boundary_id, sum(if(ring_no = 1, 0.5, -0.5) * abs(list_sum([
        (ring[i][1] - ring[1][1]) * (ring[i + 1][2] - ring[1][2])
            - (ring[i + 1][1] - ring[1][1]) * (ring[i][2] - ring[1][2])
        FOR i IN range(1, len(ring))]))) AS square_degrees
    FROM boundary_rings GROUP BY boundary_id
)
SELECT boundary_id, shape.city, count(status) AS n_listings,
    count(*) FILTER (status = 'approved') AS n_approved,
    count(*) FILTER (status = 'unapproved') AS n_unapproved,
    count(*) FILTER (status = 'unknown') AS n_unknown,
    square_degrees * 111.195 * 111.195 * cos(radians((min_lat + max_lat) / 2)) AS area_km2,
    CASE WHEN area_km2 > 0 THEN n_listings / area_km2 END AS listings_per_km2
FROM boundary_load shape JOIN areas USING (boundary_id)
LEFT JOIN (listing_boundaries JOIN permit_status USING (listing_id)) USING (boundary_id)
WHERE shape.layer = 'neighborhood'
GROUP BY boundary_id, shape.city, square_degrees, min_lat, max_lat
