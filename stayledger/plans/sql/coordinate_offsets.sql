-- Stored positions against the latest shown ones.
-- uses: registry_load, listing_snapshots
SELECT listing_id, stored.city, run_date,
    2 * 6371000 * asin(sqrt(sin(radians(shown.lat - stored.lat) / 2) ^ 2
        + cos(radians(stored.lat)) * cos(radians(shown.lat))
            * sin(radians(shown.lon - stored.lon) / 2) ^ 2)) AS offset_m,
    CASE WHEN shown.lat = stored.lat AND shown.lon = stored.lon THEN 'uncorrected'
        WHEN offset_m > 300 THEN 'suspect' ELSE 'plausible' END AS verdict
FROM registry_load stored JOIN listing_snapshots shown USING (listing_id)
WHERE offset_m IS NOT NULL AND street_number || street_name IS NOT NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY listing_id)
