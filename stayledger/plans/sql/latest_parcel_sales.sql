-- The first deed of each parcel, latest first, if it is from 2000 on.
-- uses: sales_ingest
SELECT * EXCLUDE (date_status) FROM sales_ingest
QUALIFY sold_at >= TIMESTAMP '2000-01-01' AND row_number() OVER (
    PARTITION BY city, parcel_number
    ORDER BY sold_at DESC NULLS LAST, sale_amount DESC NULLS LAST,
        street_name NULLS LAST, street_number NULLS LAST, sale_id) = 1
