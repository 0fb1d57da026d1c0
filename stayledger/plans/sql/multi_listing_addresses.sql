-- The addresses with two or more stored listings.
-- uses: registry_load
SELECT city, street_number, upper(street_name) AS street_name, count(*) AS n_listings,
    count(DISTINCT host_id) AS n_hosts,
    count(*) FILTER (room_type = 'entire_home') AS n_entire_homes,
    string_agg(listing_id, ',' ORDER BY listing_id) AS listing_ids
FROM registry_load WHERE street_number || street_name IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
