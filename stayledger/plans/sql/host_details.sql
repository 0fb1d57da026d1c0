-- The latest usable response of each listing.
-- uses: host_responses
SELECT listing_id, lookup_id, host_id, host_name FROM host_responses
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY fetched_at DESC, lookup_id DESC) = 1
