-- All deeds of each parcel, numbered from the latest.
-- uses: sales_ingest
SELECT * EXCLUDE (date_status),
    row_number() OVER (PARTITION BY city, parcel_number
        ORDER BY sold_at DESC NULLS LAST, sale_amount DESC NULLS LAST,
            street_name NULLS LAST, street_number NULLS LAST, sale_id) AS deed_no,
    count(*) OVER (PARTITION BY city, parcel_number) AS n_deeds
FROM sales_ingest
