-- Each usable lookup with the pages of the 24 hours before it.
-- uses: host_responses, search_sightings, checked_pages
SELECT DISTINCT lookup_id, fetch_id, listing_id, page.run_date, page.city, host_id, host_name,
    (epoch_us(lookup.fetched_at) - epoch_us(page.fetched_at)) // 1000000 AS wait_seconds
FROM host_responses lookup JOIN search_sightings USING (listing_id)
JOIN checked_pages page USING (fetch_id)
WHERE epoch_us(lookup.fetched_at) - epoch_us(page.fetched_at) BETWEEN 0 AND 86400e6
