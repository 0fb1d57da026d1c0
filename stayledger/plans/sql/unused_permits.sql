-- The addresses of 2023 that no stored listing has.
-- uses: registry_load
SELECT city, street_number, street_name, count(*) FILTER (permit_year = 2023) AS n_rows,
    bool_or(permit_year = 2022) AS held_before, bool_or(permit_year = 2024) AS renewed
FROM permits ANTI JOIN registry_load USING (city, street_number, street_name)
WHERE street_number <> '' AND street_name <> ''
GROUP BY ALL HAVING bool_or(permit_year = 2023)
