-- How often each address is on each list.
SELECT city, permit_year, street_number, street_name, count(*) AS n_rows
FROM permits WHERE street_number <> '' AND street_name <> '' GROUP BY ALL
