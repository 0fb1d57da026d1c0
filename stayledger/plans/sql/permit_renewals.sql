-- Each list of a city as a set, intersected with the one before.
WITH lists AS (
    SELECT city, permit_year, list(DISTINCT [street_number, street_name]) AS addresses
    FROM permits WHERE street_number <> '' AND street_name <> '' GROUP BY ALL
), pairs AS (
    SELECT *, lag(permit_year) OVER years AS previous_year,
        coalesce(lag(addresses) OVER years, []) AS previous
    FROM lists WINDOW years AS (PARTITION BY city ORDER BY permit_year)
)
SELECT city, permit_year, previous_year, len(addresses) AS n_addresses,
    len(list_intersect(addresses, previous)) AS n_renewed,
    n_addresses - n_renewed AS n_added, len(previous) - n_renewed AS n_lapsed
FROM pairs
