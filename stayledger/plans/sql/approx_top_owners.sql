-- The names on at least one in 2,000 named parcels.
-- uses: owner_names
SELECT owner_name, count(*) AS approx_parcels, (sum(count(*)) OVER ())::BIGINT AS total_parcels
FROM owner_names WHERE owner_name IS NOT NULL GROUP BY owner_name
QUALIFY approx_parcels * 2000 >= total_parcels
