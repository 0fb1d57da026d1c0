-- Stored and looked-up hosts that are both known and differ.
-- uses: registry_load, host_details
SELECT * FROM (
    SELECT listing_id, city, lookup_id, unnest(['host_id', 'host_name']) AS column_name,
        unnest([stored.host_id, stored.host_name]) AS stored_value,
        unnest([found.host_id, found.host_name]) AS found_value
    FROM registry_load stored JOIN host_details found USING (listing_id))
WHERE stored_value <> found_value
