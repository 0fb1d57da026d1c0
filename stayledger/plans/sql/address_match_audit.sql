-- Missed and repeated matches per city.
-- uses: registry_load, permit_status, listing_owners
SELECT city, count(*) AS n_listings, count(street_number || street_name) AS n_addressed,
    count(street_number || street_name) FILTER (n_parcels = 0) AS n_no_parcel,
    count(*) FILTER (n_parcels > 1) AS n_multi_parcel,
    count(*) FILTER (n_permits > 1) AS n_multi_permit,
    sum(greatest(n_permits, 1) * greatest(n_parcels, 1) - 1)::BIGINT AS n_extra_rows
FROM registry_load JOIN permit_status USING (listing_id, city)
JOIN (SELECT listing_id, count(record_id) AS n_parcels FROM listing_owners GROUP BY ALL)
    USING (listing_id)
GROUP BY city
