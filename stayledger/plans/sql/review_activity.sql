-- Each listing's latest review count against that of a year before.
-- uses: listing_snapshots
WITH readings AS (
    SELECT *, run_date <= (SELECT max(run_date) - 365 FROM search_pages) AS is_early,
        review_count > lag(review_count) OVER (PARTITION BY listing_id ORDER BY run_date) AS rose
    FROM listing_snapshots WHERE review_count IS NOT NULL
), summary AS (
    SELECT listing_id, arg_max(review_count, run_date) AS latest_count,
        coalesce(max(run_date) FILTER (is_early), min(run_date)) AS baseline_run,
        max(run_date) FILTER (rose) AS last_review_run
    FROM readings GROUP BY listing_id
)
SELECT listing_id, latest_count, baseline_run,
    greatest(latest_count - review_count, 0) AS reviews_12m, last_review_run
FROM summary JOIN readings USING (listing_id) WHERE run_date = baseline_run
