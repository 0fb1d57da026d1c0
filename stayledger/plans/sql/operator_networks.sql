-- The smallest listing id, passed along shared hosts and owners.
-- uses: host_backfill, listing_owners
WITH RECURSIVE ties AS (
    SELECT listing_id, 'host' AS kind, host_id AS name FROM host_backfill
    UNION
    SELECT listing_id, 'owner', owner_name FROM listing_owners
), spokes AS (
    SELECT listing_id AS a, min(listing_id) OVER (PARTITION BY kind, name) AS b
    FROM ties WHERE name IS NOT NULL
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached AS (
    SELECT listing_id, listing_id AS origin FROM host_backfill
    UNION
    SELECT b, origin FROM reached JOIN links ON a = listing_id WHERE origin < b
), members AS (
    SELECT listing_id, min(origin) AS network_id FROM reached GROUP BY listing_id
)
SELECT * FROM members JOIN (
    SELECT network_id, count(DISTINCT listing_id) AS n_listings,
        count(DISTINCT name) FILTER (kind = 'host') AS n_hosts,
        count(DISTINCT name) FILTER (kind = 'owner') AS n_owners
    FROM members JOIN ties USING (listing_id) GROUP BY network_id) USING (network_id)
