-- Each snapshot row with its run's number in the city, and that of the listing's previous row.
-- uses: listing_snapshots
SELECT *, lag(run_no) OVER (PARTITION BY city, listing_id ORDER BY run_date) AS previous_run_no
FROM (
    SELECT city, listing_id, run_date, max(run_date) OVER (PARTITION BY city) AS latest_run,
        dense_rank() OVER (PARTITION BY city ORDER BY run_date) AS run_no
    FROM listing_snapshots)
