-- The rings of the valid shapes.
WITH shapes AS (
    SELECT boundary_id, CASE WHEN json_valid(geojson) THEN
        CASE geojson ->> '$.type' WHEN 'MultiPolygon' THEN (geojson -> '$.coordinates')::TEXT
            WHEN 'Polygon' THEN '[' || (geojson -> '$.coordinates') || ']' END END AS numbers
    FROM boundaries
), polygons AS (
    SELECT boundary_id, unnest(parts) AS rings, generate_subscripts(parts, 1) AS polygon_no
    FROM (
        SELECT *, try_cast(numbers::JSON AS DOUBLE[][][][]) AS parts
        FROM shapes WHERE NOT regexp_matches(numbers, '"|null|true|false'))
), rings AS (
    SELECT boundary_id, polygon_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
    FROM (
        FROM polygons
        QUALIFY bool_and(coalesce(len(rings), 0) > 0) OVER (PARTITION BY boundary_id))
)
SELECT * FROM rings
QUALIFY bool_and(coalesce(len(ring) >= 4 AND ring[1][:2] = ring[-1][:2]
    AND list_min([coalesce(list_count(spot), 0) FOR spot IN ring]) >= 2, false))
    OVER (PARTITION BY boundary_id)
