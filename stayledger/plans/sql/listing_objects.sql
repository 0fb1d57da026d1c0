-- Each result that has a listing object, on good and bad pages alike.
-- uses: search_results
SELECT fetch_id, pos, result -> '$.listing' AS listing,
    (result ->> '$.listing.city') = city AS is_local
FROM (
    SELECT fetch_id, city, unnest(results) AS result, generate_subscripts(results, 1) - 1 AS pos
    FROM search_results)
WHERE json_type(result, '$.listing') = 'OBJECT'
