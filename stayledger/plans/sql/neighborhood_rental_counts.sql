-- The rental addresses in each valid neighborhood.
-- uses: boundary_rings, listing_boundaries, rental_address_points
SELECT boundary_id, city, shape.boundary_name, count(listing_id) AS n_addresses
FROM boundaries shape SEMI JOIN boundary_rings USING (boundary_id)
LEFT JOIN (FROM listing_boundaries SEMI JOIN rental_address_points USING (listing_id))
    USING (boundary_id)
WHERE shape.layer = 'neighborhood' GROUP BY ALL
