-- The latest sales at each neighborhood's rental addresses.
-- uses: listing_boundaries, rental_address_points, latest_parcel_sales
SELECT boundary_id, sale_id,
    row_number() OVER (PARTITION BY boundary_id ORDER BY street_name, street_number, sale_id)
        AS row_no,
    city, street_name, street_number, sold_at, sale_amount
FROM rental_address_points JOIN listing_boundaries USING (listing_id)
JOIN latest_parcel_sales USING (city, street_number, street_name)
WHERE layer = 'neighborhood'
