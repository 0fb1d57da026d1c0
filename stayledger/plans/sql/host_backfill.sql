-- Stored hosts, or else looked-up ones.
-- uses: registry_load, host_details
SELECT listing_id, city,
    coalesce(stored.host_id, found.host_id) AS host_id,
    coalesce(stored.host_name, found.host_name) AS host_name,
    stored.host_id IS NULL AND found.host_id IS NOT NULL AS filled_id,
    stored.host_name IS NULL AND found.host_name IS NOT NULL AS filled_name
FROM registry_load stored LEFT JOIN host_details found USING (listing_id)
