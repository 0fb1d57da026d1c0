-- Each located listing with every box that covers it.
-- uses: registry_load
SELECT listing_id, area_id, box.city = listing.city AS same_city
FROM registry_load listing
LEFT JOIN search_areas box ON lat BETWEEN sw_lat AND ne_lat AND lon BETWEEN sw_lon AND ne_lon
WHERE lat IS NOT NULL AND lon IS NOT NULL
