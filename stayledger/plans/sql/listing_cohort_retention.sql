-- Every listing against every run from its first on.
-- uses: listing_snapshots
SELECT list_min(runs) AS cohort_run, run_date, count(*) AS n_cohort,
    count(*) FILTER (list_contains(runs, run_date)) AS n_seen,
    count(*) FILTER (list_max(runs) >= run_date) AS n_surviving, n_surviving / n_cohort AS retention
FROM (SELECT list(run_date) AS runs FROM listing_snapshots GROUP BY listing_id)
JOIN (SELECT DISTINCT run_date FROM listing_snapshots) ON run_date >= list_min(runs)
GROUP BY 1, 2
