-- Each stored listing with the whole parcels at its address.
-- uses: registry_load, owner_names
SELECT listing_id, record_id, listing.city, owner_name
FROM registry_load listing
LEFT JOIN (FROM parcels JOIN owner_names USING (record_id) WHERE coalesce(unit, '') = '') parcel
    ON parcel.city = listing.city AND parcel.street_number = listing.street_number
    AND parcel.street_name = upper(listing.street_name)
