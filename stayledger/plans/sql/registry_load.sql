-- The last line of each id, with its cells typed.
WITH last_lines AS (
    SELECT *, count(*) OVER (PARTITION BY listing_id) AS n_rows
    FROM registry_rows
    WHERE listing_id <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY listing_id)
), read AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(lat, '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS lat,
        try_cast(regexp_extract(lon, '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS lon,
        try_cast(regexp_extract(last_seen, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS last_seen,
        try_cast(regexp_extract(review_count, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS review_count)
    FROM last_lines
)
SELECT listing_id, city,
    CASE WHEN abs(lat) <= 90 THEN lat END AS lat,
    CASE WHEN abs(lon) <= 180 THEN lon END AS lon,
    nullif(room_type, '') AS room_type, nullif(title, '') AS title,
    nullif(street_number, '') AS street_number, nullif(street_name, '') AS street_name,
    CASE WHEN year(last_seen) > 0 THEN last_seen END AS last_seen, review_count,
    nullif(host_id, '') AS host_id, nullif(host_name, '') AS host_name,
    nullif(comments, '') AS comments, n_rows
FROM read
