-- Titles without line breaks.
-- uses: registry_load
SELECT listing_id, regexp_replace(title, '\r\n?|\n', ' ', 'g') AS clean_title,
    clean_title IS DISTINCT FROM title AS changed
FROM registry_load
