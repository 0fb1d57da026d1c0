-- Each distinct edit with a full address, looked up in the listing's city.
-- uses: registry_load
WITH entered AS (
    SELECT DISTINCT edit_id, listing_id, city, edit.street_number, edit.street_name
    FROM registry_edits edit LEFT JOIN registry_load USING (listing_id)
    WHERE edit.street_number <> '' AND edit.street_name <> ''
), checked AS (
    SELECT edit_id, listing_id, city,
        CASE WHEN city IS NOT NULL THEN EXISTS (
            FROM permits WHERE permit_year = 2023 AND city = entered.city
                AND street_number = entered.street_number AND street_name = entered.street_name)
        END AS approved,
        CASE WHEN city IS NOT NULL THEN (
            SELECT count(*) FROM parcels WHERE coalesce(unit, '') = '' AND city = entered.city
                AND street_number = entered.street_number
                AND street_name = upper(entered.street_name))
        END AS n_parcels
    FROM entered
)
SELECT *, CASE WHEN city IS NULL THEN 'not_stored' WHEN approved THEN 'approved'
    WHEN n_parcels = 0 THEN 'no_such_parcel' ELSE 'unapproved' END AS verdict
FROM checked
