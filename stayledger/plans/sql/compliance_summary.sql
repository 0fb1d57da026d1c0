-- Listings by status, rolled up over room types and cities.
-- uses: registry_load, permit_status
SELECT CASE grouping(city, room_type) WHEN 0 THEN 'room_type' WHEN 1 THEN 'city' ELSE 'total' END
        AS level,
    city, room_type, count(*) AS n_listings,
    count(*) FILTER (status = 'approved') AS n_approved,
    count(*) FILTER (status = 'unapproved') AS n_unapproved,
    count(*) FILTER (status = 'unknown') AS n_unknown,
    count(*) FILTER (is_active) AS n_active,
    n_approved / nullif(n_approved + n_unapproved, 0) AS approval_rate
FROM (
    SELECT *, last_seen = max(last_seen) OVER (PARTITION BY city) AS is_active
    FROM registry_load JOIN permit_status USING (listing_id, city))
GROUP BY ROLLUP (city, room_type)
