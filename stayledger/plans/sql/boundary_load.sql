-- Each boundary with the measures of its rings.
-- uses: boundary_rings
SELECT boundary_id, city, layer, n_polygons IS NOT NULL AS is_valid,
    measures.* EXCLUDE (boundary_id)
FROM boundaries LEFT JOIN (
    SELECT boundary_id, max(polygon_no)::INT AS n_polygons,
        (count(DISTINCT (polygon_no, ring_no)) FILTER (ring_no > 1))::INT AS n_holes,
        count(*)::INT AS n_positions, min(spot[1]) AS min_lon, min(spot[2]) AS min_lat,
        max(spot[1]) AS max_lon, max(spot[2]) AS max_lat
    FROM (SELECT * EXCLUDE (ring), unnest(ring) AS spot FROM boundary_rings)
    GROUP BY boundary_id) measures USING (boundary_id)
