-- The smallest id, passed along all pairs that are near and similar.
-- uses: title_words, listing_distances
WITH RECURSIVE links AS (
    SELECT a, b FROM listing_distances
    JOIN title_words one ON one.listing_id = a
    JOIN title_words other ON other.listing_id = b AND other.city = one.city
    WHERE 5 * len(list_intersect(one.words, other.words))
        >= 4 * len(list_distinct(one.words || other.words))
), reached AS (
    SELECT a AS listing_id, a AS origin FROM links
    UNION
    SELECT b, origin FROM reached JOIN links ON a = listing_id WHERE origin < b
)
SELECT listing_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_listings,
    min(listing_id) FILTER (street_number || street_name IS NOT NULL) OVER (PARTITION BY group_id)
        AS address_source_id
FROM (SELECT listing_id, min(origin) AS group_id FROM reached GROUP BY listing_id)
JOIN title_words USING (listing_id)
QUALIFY n_listings > 1
