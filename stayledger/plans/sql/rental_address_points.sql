-- Each address of a located listing, with its first listing and all its hosts.
-- uses: registry_load
SELECT city, street_number, upper(street_name) AS street_name, min(listing_id) AS listing_id,
    arg_min(lat, listing_id) AS lat, arg_min(lon, listing_id) AS lon, list(host_id) AS host_ids
FROM registry_load WHERE lat + lon IS NOT NULL AND street_number || street_name IS NOT NULL
GROUP BY 1, 2, 3
