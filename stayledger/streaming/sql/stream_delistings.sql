-- The gaps of more than 90 days after each listing's runs.
-- uses: listing_snapshots
SELECT *, (coalesce(returned_on, (SELECT max(run_date) FROM search_pages)) - last_seen)::INT
    AS days_silent
FROM (
    SELECT listing_id, run_date AS last_seen,
        lead(run_date) OVER (PARTITION BY listing_id ORDER BY run_date) AS returned_on
    FROM listing_snapshots)
WHERE days_silent > 90
