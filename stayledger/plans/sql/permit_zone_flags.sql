-- Permit status against the zones that contain each listing.
-- uses: registry_load, permit_status, listing_boundaries
SELECT listing_id, city, status,
    CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN count(boundary_id) END AS n_zones,
    CASE WHEN n_zones IS NULL THEN 'no_location' WHEN n_zones = 0 THEN 'not_required'
        WHEN status = 'approved' THEN 'permitted' WHEN status = 'unapproved' THEN 'violation'
        ELSE 'address_needed' END AS finding
FROM registry_load JOIN permit_status USING (listing_id, city)
LEFT JOIN (FROM listing_boundaries WHERE layer = 'permit_zone') USING (listing_id)
GROUP BY listing_id, city, status, lat, lon
