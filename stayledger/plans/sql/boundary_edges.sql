-- The edges of all rings of the valid shapes.
-- uses: boundary_rings
SELECT boundary_id, layer, polygon_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT boundary_id, layer, polygon_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM boundary_rings JOIN boundaries USING (boundary_id))
