-- Each parcel's best sale of a day beside that of the day before.
-- uses: priced_sales
WITH daily AS (
    SELECT *, sold_at::DATE AS sold_on FROM priced_sales WHERE parcel_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, parcel_number, sold_on ORDER BY sale_amount DESC, sale_id) = 1
)
SELECT sale_id, city, parcel_number, lag(sale_id) OVER history AS previous_sale_id,
    lag(sold_on) OVER history AS bought_on, sold_on, (sold_on - bought_on)::INT AS days_held,
    sale_amount / lag(sale_amount) OVER history AS price_ratio
FROM daily WINDOW history AS (PARTITION BY city, parcel_number ORDER BY sold_on)
QUALIFY previous_sale_id IS NOT NULL
