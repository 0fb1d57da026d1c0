-- Each seen and addressed listing with the latest of all earlier sales there.
-- uses: registry_load, registry_apply_edits, listing_snapshots, priced_sales
SELECT listing_id, listing.city, first_seen, is_new, sale_id, sold_at, sale_amount,
    (first_seen - sold_at::DATE)::INT AS days_before,
    coalesce(is_new AND days_before <= 365, false) AS converted
FROM registry_apply_edits listing
JOIN (
    SELECT listing_id, min(run_date) AS first_seen,
        listing_id NOT IN (SELECT listing_id FROM registry_load) AS is_new
    FROM listing_snapshots GROUP BY listing_id) USING (listing_id)
LEFT JOIN priced_sales sale ON sale.city = listing.city
    AND sale.street_number = listing.street_number
    AND sale.street_name = upper(listing.street_name) AND sold_at::DATE <= first_seen
WHERE listing.street_number IS NOT NULL AND listing.street_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY sold_at DESC, sale_amount DESC, sale_id) = 1
