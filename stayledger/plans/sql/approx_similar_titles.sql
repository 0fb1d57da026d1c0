-- The shared words of all pairs of wordings, counted.
-- uses: title_words
WITH uses AS (
    SELECT min(listing_id) AS wording, count(*) AS n_listings,
        len(words) AS n, unnest(words) AS word
    FROM title_words GROUP BY words
)
SELECT a.wording AS wording_a, b.wording AS wording_b,
    count(*) / (a.n + b.n - count(*)) AS similarity,
    a.n_listings AS n_listings_a, b.n_listings AS n_listings_b
FROM uses a JOIN uses b ON a.word = b.word AND a.wording < b.wording
GROUP BY a.wording, b.wording, a.n, b.n, a.n_listings, b.n_listings HAVING similarity >= 0.8
