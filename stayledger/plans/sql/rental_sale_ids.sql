-- The deeds at the address of any stored listing.
-- uses: registry_load, sales_ingest
SELECT sale_id FROM sales_ingest sale
SEMI JOIN registry_load listing ON sale.city = listing.city
    AND sale.street_number = listing.street_number AND sale.street_name = upper(listing.street_name)
