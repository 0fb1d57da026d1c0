-- One marker per row of the refreshed registry.
-- uses: registry_refresh
WITH labelled AS (
    SELECT *, concat(lat, ',', lon) AS point,
        if(street_number IS NULL, point || ' (approximate)',
            concat(street_number, ' ', street_name)) AS label
    FROM registry_refresh
), escaped AS (
    SELECT *,
        [replace(replace(replace(url_encode(text), '%20', '+'), '%2A', '*'), '~', '%7E')
            FOR text IN [label || ' ' || city, listing_id]] AS for_url,
        [replace(replace(replace(replace(replace(
                text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
            FOR text IN [label, room_type]] AS for_html
    FROM labelled
)
SELECT listing_id, city, lat, lon, room_type AS rental_type,
    CASE WHEN street_number IS NULL THEN 'gray' WHEN approved THEN 'green' ELSE 'red' END AS color,
    'home' AS icon, 'fa' AS icon_prefix, label,
    'https://maps.example/'
        || if(street_number IS NULL, 'search/' || point, 'place/' || for_url[1] || '/')
        AS location_url,
    concat('<ul><li><a href="', location_url, '">', for_html[1], '</a></li>',
        '<li><a href="https://stays.example/rooms/', for_url[2], '">Listing (', for_html[2],
        ')</a></li></ul>') AS popup
FROM escaped
