-- Every listing against every edge at its latitude.
-- uses: registry_load, boundary_edges
WITH inside AS (
    SELECT DISTINCT listing_id, boundary_id
    FROM registry_load JOIN boundary_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY listing_id, boundary_id, polygon_no
    HAVING bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
            AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > lat) <> (y2 > lat)
            AND lon < x1 + (x2 - x1) * (lat - y1) / nullif(y2 - y1, 0)) % 2 = 1
)
SELECT listing_id, boundary_id, layer, boundary_name FROM inside JOIN boundaries USING (boundary_id)
