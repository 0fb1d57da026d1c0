-- DBSCAN over all pairs of neighbors.
-- uses: registry_load, listing_distances
WITH RECURSIVE neighbors AS (
    SELECT a, b FROM listing_distances
    WHERE distance_m <= 150 AND a IN (SELECT listing_id FROM registry_load)
        AND b IN (SELECT listing_id FROM registry_load)
), density AS (
    SELECT a AS listing_id, count(*) AS n_neighbors FROM neighbors GROUP BY a
), reached AS (
    SELECT listing_id, listing_id AS origin FROM density WHERE n_neighbors >= 5
    UNION
    SELECT b, origin FROM reached JOIN density USING (listing_id) JOIN neighbors ON a = listing_id
    WHERE n_neighbors >= 5 AND origin <= listing_id
)
SELECT listing_id, n_neighbors,
    CASE WHEN n_neighbors >= 5 THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END
        AS role,
    min(origin) AS hotspot_id
FROM density LEFT JOIN reached USING (listing_id) GROUP BY listing_id, n_neighbors
