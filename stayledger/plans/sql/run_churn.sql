-- Each run's listings by when they were last seen.
-- uses: numbered_appearances
SELECT *, lag(n_seen, 1, 0) OVER (PARTITION BY city ORDER BY run_date) - n_kept AS n_gone
FROM (
    SELECT city, run_date, count(*) AS n_seen, count(*) FILTER (previous_run_no IS NULL) AS n_new,
        count(*) FILTER (previous_run_no = run_no - 1) AS n_kept,
        count(*) FILTER (previous_run_no < run_no - 1) AS n_returned
    FROM numbered_appearances GROUP BY ALL)
