-- Every unapproved listing compared with every permit that has its number.
-- uses: registry_load, permit_status, tidy_street_names
WITH addresses AS (
    SELECT listing_id, city, street_number, street_name
    FROM registry_load JOIN permit_status USING (listing_id, city) WHERE status = 'unapproved'
    UNION ALL
    SELECT NULL, city, street_number, street_name FROM permits WHERE permit_year = 2023
), tidied AS (
    SELECT *, regexp_extract_all(replace(upper(street_number), '.', ''), '[^ ]+') AS number
    FROM addresses JOIN tidy_street_names USING (street_name) WHERE len(number) > 0
), pairs AS (
    SELECT listing.listing_id, city, permit.street_number, permit.street_name,
        string_split(listing.name, '') AS a, string_split(permit.name, '') AS b,
        list_sort(list_distinct(a || b)) AS alphabet
    FROM tidied listing JOIN tidied permit USING (city, number)
    WHERE listing.listing_id IS NOT NULL AND permit.listing_id IS NULL
)
-- levenshtein counts bytes, so each character is first replaced by a one-byte code.
SELECT listing_id, city, street_number AS permit_street_number, street_name AS permit_street_name,
    levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN b], ''))::INT AS edit_distance
FROM pairs WHERE edit_distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY edit_distance, street_name, street_number) = 1
