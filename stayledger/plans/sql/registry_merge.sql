-- Unseen, seen and new listings.
-- uses: registry_load, listing_snapshots
WITH stored AS (
    SELECT * EXCLUDE (n_rows) FROM registry_load
), fresh AS (
    SELECT * FROM listing_snapshots QUALIFY run_date = max(run_date) OVER (PARTITION BY listing_id)
)
SELECT * FROM stored ANTI JOIN fresh USING (listing_id)
UNION ALL BY NAME
SELECT stored.* REPLACE (
    fresh.title AS title, fresh.review_count AS review_count, run_date AS last_seen)
FROM stored JOIN fresh USING (listing_id)
UNION ALL BY NAME
SELECT listing_id, city, lat, lon, room_type, title, review_count, run_date AS last_seen
FROM fresh ANTI JOIN stored USING (listing_id)
