-- The ten hosts with the most listings in each city.
-- uses: host_backfill
SELECT city, host_id, (row_number() OVER ranking)::INT AS host_rank, n_listings,
    n_listings / sum(n_listings) OVER market AS share,
    sum(n_listings) OVER ranking / sum(n_listings) OVER market AS cumulative_share
FROM (
    SELECT city, host_id, count(*) AS n_listings
    FROM host_backfill WHERE host_id IS NOT NULL GROUP BY ALL)
WINDOW market AS (PARTITION BY city),
    ranking AS (PARTITION BY city ORDER BY n_listings DESC, host_id)
QUALIFY host_rank <= 10
