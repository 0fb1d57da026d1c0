-- A session starts after each pause of more than 30 minutes.
WITH requests AS (
    SELECT DISTINCT fetch_id, area_id, tile_idx, make_timestamp(epoch_us(fetched_at)) AS instant
    FROM search_pages
), pauses AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY area_id ORDER BY instant) AS pause
    FROM requests
), sessions AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY area_id ORDER BY instant) AS session_no
    FROM pauses
)
SELECT area_id, min(instant) AS session_start, max(instant) AS session_end, count(*) AS n_pages,
    count(DISTINCT tile_idx) AS n_tiles
FROM sessions GROUP BY area_id, session_no
