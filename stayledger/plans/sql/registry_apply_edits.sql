-- The merged registry with the latest non-null edit of each cell.
-- uses: registry_merge
WITH edit AS (
    SELECT listing_id,
        any_value(street_number ORDER BY edited_at DESC, edit_id DESC) AS street_number,
        any_value(street_name ORDER BY edited_at DESC, edit_id DESC) AS street_name,
        any_value(lat ORDER BY edited_at DESC, edit_id DESC) FILTER (abs(lat) <= 90) AS lat,
        any_value(lon ORDER BY edited_at DESC, edit_id DESC) FILTER (abs(lon) <= 180) AS lon,
        any_value(comments ORDER BY edited_at DESC, edit_id DESC) AS comments,
        count(DISTINCT edit_id) AS n_edits,
        make_timestamp(epoch_us(max(edited_at))) AS last_edited_at
    FROM registry_edits GROUP BY listing_id
)
SELECT listing_id, city,
    nullif(coalesce(edit.street_number, merged.street_number), '') AS street_number,
    nullif(coalesce(edit.street_name, merged.street_name), '') AS street_name,
    coalesce(edit.lat, merged.lat) AS lat, coalesce(edit.lon, merged.lon) AS lon,
    nullif(coalesce(edit.comments, merged.comments), '') AS comments,
    coalesce(n_edits, 0) AS n_edits, last_edited_at
FROM registry_merge merged LEFT JOIN edit USING (listing_id)
