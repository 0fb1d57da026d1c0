-- The stored listings with a blank host id or name.
-- uses: registry_load, host_details
SELECT listing_id, city, host_id IS NULL AS needs_host_id, host_name IS NULL AS needs_host_name,
    to_base64(encode('StayListing:' || listing_id)) AS lookup_key,
    listing_id IN (SELECT listing_id FROM host_details) AS answered
FROM registry_load WHERE host_id IS NULL OR host_name IS NULL
