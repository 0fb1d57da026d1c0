-- The parcels with blanks as null and the whole ones counted.
SELECT *, unit IS NULL AS is_whole,
    CASE WHEN street_number IS NOT NULL AND street_name IS NOT NULL THEN
        count(*) FILTER (unit IS NULL) OVER (PARTITION BY city, street_number, street_name)
    END AS n_whole_at_address
FROM (
    SELECT record_id, city, nullif(parcel_number, '') AS parcel_number,
        nullif(street_number, '') AS street_number, nullif(street_name, '') AS street_name,
        nullif(unit, '') AS unit, nullif(owner_raw, '') AS owner_raw
    FROM parcels)
