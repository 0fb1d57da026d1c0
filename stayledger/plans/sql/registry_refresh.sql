-- The merged registry joined to every matching permit row and parcel.
-- uses: registry_merge, host_backfill, owner_names
SELECT listing_id, listing.city, lat, lon, room_type, title, listing.street_number,
    listing.street_name, permit_year IS NOT NULL AS approved, last_seen, review_count,
    host.host_id, host.host_name, owner_name,
    nullif(count(host.host_id) OVER (PARTITION BY host.host_id), 0) AS count_by_host_id,
    nullif(count(owner_name) OVER (PARTITION BY owner_name), 0) AS count_by_owner_name,
    comments
FROM registry_merge listing
LEFT JOIN host_backfill host USING (listing_id)
LEFT JOIN (FROM permits WHERE permit_year = 2023) permit
    ON permit.city = listing.city AND permit.street_number = listing.street_number
    AND permit.street_name = listing.street_name
LEFT JOIN (FROM parcels JOIN owner_names USING (record_id) WHERE coalesce(unit, '') = '') parcel
    ON parcel.city = listing.city AND parcel.street_number = listing.street_number
    AND parcel.street_name = upper(listing.street_name)
