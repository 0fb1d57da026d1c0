-- The deeds with a date and an amount above zero.
-- uses: sales_ingest
SELECT * FROM sales_ingest WHERE sold_at IS NOT NULL AND sale_amount > 0
