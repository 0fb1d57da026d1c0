-- The deeds with their dates taken apart and added up again.
WITH pieces AS (
    SELECT *, regexp_extract(sale_date,
        '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)'
        '(?:Z|([+-])([01]\d|2[0-3])(?::([0-5]\d))?)?)?$',
        ['date', 'time', 'sign', 'hours', 'minutes']) AS piece
    FROM parcel_sales
), clocks AS (
    SELECT *,
        try_cast(trim(replace(piece.date, '/', '-') || ' ' || piece.time) AS TIMESTAMP) AS clock,
        (('0' || piece.hours)::INT * 60 + ('0' || piece.minutes)::INT)
            * if(piece.sign = '-', -1, 1) AS minutes_east
    FROM pieces
)
SELECT sale_id, city, nullif(parcel_number, '') AS parcel_number,
    nullif(street_number, '') AS street_number, nullif(street_name, '') AS street_name,
    CASE WHEN year(clock) > 0 THEN clock - to_minutes(minutes_east) END AS sold_at, sale_amount,
    CASE WHEN sold_at IS NOT NULL THEN 'ok' WHEN sale_date <> '' THEN 'unreadable' ELSE 'blank' END
        AS date_status
FROM clocks
