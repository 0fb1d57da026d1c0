-- The same rows as the batch job.
-- uses: search_sightings
SELECT * FROM search_sightings
