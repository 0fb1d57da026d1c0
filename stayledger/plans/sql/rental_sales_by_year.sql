-- Counts and medians of rental and other sales.
-- uses: priced_sales, rental_sale_ids
SELECT city, year(sold_at)::INT AS sale_year, count(*) AS n_sales,
    count(*) FILTER (is_rental) AS n_rental_sales,
    median(sale_amount::DOUBLE) FILTER (is_rental) AS median_rental,
    median(sale_amount::DOUBLE) FILTER (NOT is_rental) AS median_other
FROM (SELECT *, sale_id IN (FROM rental_sale_ids) AS is_rental FROM priced_sales)
WHERE sold_at >= TIMESTAMP '2000-01-01' GROUP BY ALL
