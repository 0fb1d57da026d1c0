-- The latest run's addressed listings, less those with a permit, against every zone's edges.
-- uses: search_page_validation, search_sightings, registry_merge, registry_apply_edits, tidy_street_names, boundary_edges
WITH latest_runs AS (
    SELECT city, max(run_date) AS run_date FROM search_page_validation WHERE status = 'ok' GROUP BY city
), advertised AS (
    SELECT DISTINCT listing_id, run_date AS last_seen, registry_merge.review_count
    FROM search_sightings JOIN latest_runs USING (city, run_date)
    JOIN registry_merge USING (listing_id, city)
), addresses AS (
    SELECT *, trim(regexp_replace(replace(upper(street_number), '.', ''), ' +', ' ', 'g'), ' ')
        AS number
    FROM (
        FROM advertised JOIN registry_apply_edits USING (listing_id)
        UNION ALL BY NAME
        FROM permits QUALIFY permit_year = max(permit_year) OVER (PARTITION BY city))
    JOIN tidy_street_names USING (street_name)
), unpermitted AS (
    FROM addresses
    ANTI JOIN (FROM addresses WHERE listing_id IS NULL) USING (city, number, name)
    WHERE number <> ''
), inside AS (
    SELECT listing_id
    FROM unpermitted JOIN boundary_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE layer = 'permit_zone'
    GROUP BY listing_id, boundary_id, polygon_no
    HAVING bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
            AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > lat) <> (y2 > lat)
            AND lon < x1 + (x2 - x1) * (lat - y1) / nullif(y2 - y1, 0)) % 2 = 1
)
SELECT city, number AS street_number, name AS street_name, last_seen, count(*) AS n_listings,
    min(listing_id) AS first_listing_id, sum(coalesce(review_count, 0))::BIGINT AS total_reviews
FROM unpermitted SEMI JOIN inside USING (listing_id) GROUP BY 1, 2, 3, 4
