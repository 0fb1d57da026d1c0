-- A version starts wherever a snapshot row differs from the one before.
-- uses: listing_snapshots
WITH starts AS (
    SELECT *, (title, room_type, lat, lon) IS DISTINCT FROM
        lag((title, room_type, lat, lon)) OVER (PARTITION BY listing_id ORDER BY run_date) AS starts
    FROM listing_snapshots
), versions AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY listing_id ORDER BY run_date) AS version_no
    FROM starts
)
SELECT listing_id, version_no::INT AS version_no, title, room_type, lat, lon,
    min(run_date) AS valid_from,
    lead(min(run_date)) OVER (PARTITION BY listing_id ORDER BY version_no) AS valid_to,
    count(*) AS n_runs
FROM versions GROUP BY listing_id, version_no, title, room_type, lat, lon
