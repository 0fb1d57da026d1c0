-- The first fault of each page.
-- uses: search_results, listing_objects
WITH faults AS (
    SELECT fetch_id,
        bool_or(NOT json_exists(listing, '$.city') OR is_local AND NOT (
            json_exists(listing, '$.id') AND json_exists(listing, '$.name')
            AND json_exists(listing, '$.roomTypeCategory')
            AND json_exists(listing, '$.coordinate.latitude')
            AND json_exists(listing, '$.coordinate.longitude'))) AS lacks_key,
        bool_or(is_local AND coalesce(listing ->> '$.id', '') = '') AS lacks_id
    FROM listing_objects GROUP BY fetch_id
)
SELECT fetch_id, run_date, city,
    CASE WHEN NOT is_json THEN 'not_json' WHEN results IS NULL THEN 'no_results'
        WHEN lacks_key THEN 'missing_key' WHEN lacks_id THEN 'no_id' ELSE 'ok' END AS status,
    len(results)::INT AS n_results
FROM search_results LEFT JOIN faults USING (fetch_id)
