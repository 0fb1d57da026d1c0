-- A spell starts wherever the city's previous run missed the listing.
-- uses: numbered_appearances
SELECT city, listing_id, spell_no::INT AS spell_no, min(run_date) AS first_run,
    max(run_date) AS last_run, count(*) AS n_runs, bool_or(run_date = latest_run) AS active
FROM (
    SELECT *, count(*) FILTER (previous_run_no IS DISTINCT FROM run_no - 1)
        OVER (PARTITION BY city, listing_id ORDER BY run_date) AS spell_no
    FROM numbered_appearances)
GROUP BY ALL
