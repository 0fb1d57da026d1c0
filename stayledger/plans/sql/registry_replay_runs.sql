-- The outcome of all runs in closed form: first values for inserts, first finds for hosts.
-- uses: registry_load, registry_merge, listing_snapshots, host_responses
WITH inserted AS (
    SELECT * FROM listing_snapshots ANTI JOIN registry_load USING (listing_id)
    QUALIFY run_date = min(run_date) OVER (PARTITION BY listing_id)
), answers AS (
    SELECT listing_id, run_date, host_id, host_name
    FROM host_responses JOIN (SELECT DISTINCT run_date FROM search_pages)
        ON make_timestamp(epoch_us(fetched_at))::DATE <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, run_date ORDER BY fetched_at DESC, lookup_id DESC) = 1
), found AS (
    SELECT listing_id, any_value(host_id ORDER BY answers.run_date) AS host_id,
        any_value(host_name ORDER BY answers.run_date) AS host_name
    FROM answers LEFT JOIN inserted USING (listing_id)
    WHERE inserted.run_date IS NULL OR answers.run_date > inserted.run_date
    GROUP BY listing_id
)
SELECT merged.* REPLACE (
        if(run_date IS NULL, merged.city, inserted.city) AS city,
        if(run_date IS NULL, merged.lat, inserted.lat) AS lat,
        if(run_date IS NULL, merged.lon, inserted.lon) AS lon,
        if(run_date IS NULL, merged.room_type, inserted.room_type) AS room_type,
        coalesce(merged.host_id, found.host_id) AS host_id,
        coalesce(merged.host_name, found.host_name) AS host_name),
    run_date AS first_run
FROM registry_merge merged LEFT JOIN inserted USING (listing_id) LEFT JOIN found USING (listing_id)
