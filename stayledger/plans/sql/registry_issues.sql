-- Seven checks on every line of the stored registry.
WITH lines AS (
    SELECT * REPLACE (nullif(listing_id, '') AS listing_id),
        nullif(street_number, '') AS number, nullif(street_name, '') AS name,
        max(line_no) OVER (PARTITION BY listing_id) AS last_line,
        try_cast(regexp_extract(lat, '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS latitude,
        try_cast(regexp_extract(lon, '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS longitude,
        try_cast(regexp_extract(last_seen, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS seen_on
    FROM registry_rows
), checks AS (
    SELECT line_no, city, listing_id, unnest([
        ('no_id', listing_id IS NULL, NULL),
        ('superseded', listing_id IS NOT NULL AND line_no < last_line, last_line::TEXT),
        ('half_address', (number IS NULL) <> (name IS NULL), coalesce(number, name)),
        ('unreadable_lat', lat <> '' AND (abs(latitude) <= 90) IS NOT TRUE, lat),
        ('unreadable_lon', lon <> '' AND (abs(longitude) <= 180) IS NOT TRUE, lon),
        ('unreadable_last_seen', last_seen <> '' AND (year(seen_on) > 0) IS NOT TRUE, last_seen),
        ('unreadable_review_count', NOT regexp_full_match(review_count, '| *\d{1,18} *'),
            review_count)
    ]) AS outcome
    FROM lines
)
SELECT line_no, city, listing_id, outcome[1] AS issue, outcome[3] AS detail
FROM checks WHERE outcome[2]
