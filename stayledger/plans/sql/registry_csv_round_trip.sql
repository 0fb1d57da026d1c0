-- The stored listings unchanged, numbered within their city.
-- uses: registry_load
SELECT * EXCLUDE (n_rows), row_number() OVER (PARTITION BY city ORDER BY listing_id) AS row_no
FROM registry_load
