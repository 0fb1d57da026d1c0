-- Each listing's host compared with its owners.
-- uses: host_backfill, listing_owners
SELECT listing_id, city, host_name, count(DISTINCT owner_name) AS n_owners,
    CASE WHEN n_owners = 0 THEN 'no_owner' WHEN bool_or(owner_name LIKE '% LLC') THEN 'company'
        WHEN host_name IS NULL THEN 'no_host'
        WHEN bool_or(lower(regexp_extract(owner_name, '\pL+'))
            = nullif(lower(regexp_extract(host_name, '\pL+')), '')) THEN 'owner_hosted'
        ELSE 'third_party' END AS relation
FROM host_backfill JOIN listing_owners USING (listing_id, city)
GROUP BY listing_id, city, host_name
