-- The listings of each host, summed up.
-- uses: registry_load, host_backfill, permit_status
WITH hosted AS (
    SELECT listing_id, host_id, host_name,
        count(host_name) OVER (PARTITION BY host_id, host_name) AS n_uses
    FROM host_backfill WHERE host_id IS NOT NULL
)
SELECT hosted.host_id, first(hosted.host_name ORDER BY n_uses DESC, hosted.host_name) AS host_name,
    count(*) AS n_listings, count(DISTINCT city) AS n_cities,
    count(DISTINCT (city, street_number, upper(street_name)))
        FILTER (street_number IS NOT NULL AND street_name IS NOT NULL) AS n_addresses,
    count(*) FILTER (status = 'unapproved') AS n_unapproved,
    sum(coalesce(review_count, 0))::BIGINT AS total_reviews
FROM hosted JOIN registry_load USING (listing_id) JOIN permit_status USING (listing_id, city)
GROUP BY hosted.host_id
