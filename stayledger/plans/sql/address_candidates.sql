-- All of a city's rental addresses within 200 m of each listing without a number, ranked.
-- uses: registry_load, rental_address_points, listing_distances
WITH near AS (
    SELECT listing.listing_id, address.street_number, address.street_name, distance_m,
        coalesce(list_contains(host_ids, host_id), false) AS same_host
    FROM listing_distances
    JOIN registry_load listing ON a = listing.listing_id
    JOIN rental_address_points address ON b = address.listing_id AND address.city = listing.city
    WHERE listing.street_number IS NULL AND distance_m <= 200
)
SELECT listing_id, (row_number() OVER (PARTITION BY listing_id
        ORDER BY same_host DESC, round(distance_m, 3), street_name, street_number))::INT
        AS candidate_rank,
    street_number, street_name, distance_m, same_host
FROM near QUALIFY candidate_rank <= 3
