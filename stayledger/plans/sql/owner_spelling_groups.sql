-- All pairs of a city's names compared character by character, then closed transitively.
-- uses: owner_names
WITH RECURSIVE names AS (
    SELECT city, owner_name, length(owner_name) AS n, count(*) AS n_parcels
    FROM parcels JOIN owner_names USING (record_id) WHERE length(owner_name) >= 8 GROUP BY ALL
), alike AS MATERIALIZED (
    SELECT city, a.owner_name AS a, b.owner_name AS b, greatest(a.n, b.n) AS n
    FROM names a JOIN names b USING (city)
    WHERE abs(a.n - b.n) <= 1
        AND (left(a.owner_name, 4) = left(b.owner_name, 4)
            OR right(a.owner_name, 4) = right(b.owner_name, 4))
), links AS (
    SELECT city, a, b FROM alike
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND right(a, n - 1 - i) = right(b, n - 1 - i) FOR i IN range(n)])
), connected AS (
    SELECT * FROM links
    UNION
    SELECT city, connected.a, links.b FROM connected JOIN links USING (city)
    WHERE connected.b = links.a
)
SELECT own.city, own.owner_name, own.n_parcels,
    first(other.owner_name ORDER BY other.n_parcels DESC, other.owner_name) AS group_name,
    sum(other.n_parcels)::BIGINT AS group_parcels
FROM connected
JOIN names own ON own.city = connected.city AND own.owner_name = a
JOIN names other ON other.city = connected.city AND other.owner_name = b
GROUP BY ALL HAVING count(*) > 1
