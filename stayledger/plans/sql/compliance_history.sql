-- Each snapshot row with the edits and the permit list of its day, beside the row before it.
-- uses: listing_snapshots, registry_load
WITH known AS (
    SELECT seen.city, run_date, listing_id,
        nullif(coalesce((
            SELECT arg_max(street_number, (edited_at, edit_id)) FROM registry_edits AS edit
            WHERE edit.listing_id = seen.listing_id AND epoch(edited_at) < epoch(run_date + 1)
        ), stored.street_number), '') AS street_number,
        nullif(coalesce((
            SELECT arg_max(street_name, (edited_at, edit_id)) FROM registry_edits AS edit
            WHERE edit.listing_id = seen.listing_id AND epoch(edited_at) < epoch(run_date + 1)
        ), stored.street_name), '') AS street_name,
        (
            SELECT max(permit_year) FROM permits
            WHERE permits.city = seen.city AND permit_year <= year(run_date)
        ) AS permit_year
    FROM listing_snapshots AS seen LEFT JOIN registry_load AS stored USING (listing_id)
), judged AS (
    SELECT *, CASE WHEN street_number IS NULL THEN 'unknown'
        WHEN is_listed THEN 'approved' ELSE 'unapproved' END AS status
    FROM known LEFT JOIN (SELECT DISTINCT *, true AS is_listed FROM permits)
        USING (city, permit_year, street_number, street_name)
)
SELECT city, run_date, permit_year, count(*) AS n_listings,
    count(*) FILTER (status = 'approved') AS n_approved,
    count(*) FILTER (status = 'unapproved') AS n_unapproved,
    count(*) FILTER (status = 'unknown') AS n_unknown,
    count(*) FILTER (earlier = 'unknown' AND status <> 'unknown') AS n_identified,
    count(*) FILTER (earlier = 'unapproved' AND status = 'approved') AS n_legalized,
    count(*) FILTER (earlier = 'approved' AND status = 'unapproved') AS n_lapsed
FROM (
    SELECT *, lag(status) OVER (PARTITION BY city, listing_id ORDER BY run_date) AS earlier
    FROM judged)
GROUP BY city, run_date, permit_year
