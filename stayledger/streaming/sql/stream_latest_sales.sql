-- The batch job's rows, marked where a listing has their address.
-- uses: latest_parcel_sales, rental_sale_ids
SELECT *, sale_id IN (FROM rental_sale_ids) AS is_rental FROM latest_parcel_sales
