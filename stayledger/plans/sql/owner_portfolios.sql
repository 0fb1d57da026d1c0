-- The rentals of each owner against all their parcels.
-- uses: registry_load, listing_owners, owner_names
SELECT owner_name, count(DISTINCT listing_id) AS n_listings,
    count(DISTINCT record_id) AS n_rental_parcels, count(DISTINCT city) AS n_cities,
    count(DISTINCT host_id) AS n_hosts, n_parcels, n_rental_parcels / n_parcels AS rental_share
FROM listing_owners JOIN registry_load USING (listing_id, city)
JOIN (SELECT owner_name, count(*) AS n_parcels FROM owner_names GROUP BY ALL) USING (owner_name)
GROUP BY owner_name, n_parcels
