-- The cells that differ between the stored and the merged registry.
-- uses: registry_load, registry_merge
SELECT * FROM (
    SELECT listing_id, unnest(['title', 'review_count', 'last_seen']) AS column_name,
        if(stored.city IS NULL, 'insert', 'update') AS change,
        unnest([stored.title, stored.review_count::TEXT, stored.last_seen::TEXT]) AS old_value,
        unnest([merged.title, merged.review_count::TEXT, merged.last_seen::TEXT]) AS new_value
    FROM registry_merge merged LEFT JOIN registry_load stored USING (listing_id))
WHERE old_value IS DISTINCT FROM new_value
