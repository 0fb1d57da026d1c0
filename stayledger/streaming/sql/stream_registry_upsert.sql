-- The same rows as the batch job.
-- uses: registry_merge
SELECT * FROM registry_merge
