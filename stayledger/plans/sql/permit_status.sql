-- Each stored listing against the permits of 2023.
-- uses: registry_load
SELECT listing_id, city, count(permit_year) AS n_permits, n_permits > 0 AS approved,
    CASE WHEN street_number IS NULL THEN 'unknown' WHEN approved THEN 'approved'
        ELSE 'unapproved' END AS status
FROM registry_load
LEFT JOIN (FROM permits WHERE permit_year = 2023) USING (city, street_number, street_name)
GROUP BY listing_id, city, street_number
