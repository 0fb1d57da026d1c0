-- Each box cut two by two.
SELECT area_id, (i * 2 + j)::INT AS tile_idx, city, lat_step, lon_step,
    box.ne_lat - lat_step * i AS ne_lat, box.ne_lon - lon_step * j AS ne_lon,
    box.ne_lat - lat_step * i - lat_step AS sw_lat, box.ne_lon - lon_step * j - lon_step AS sw_lon
FROM (
    SELECT *, abs(ne_lat - sw_lat) / 2 AS lat_step, abs(ne_lon - sw_lon) / 2 AS lon_step,
        unnest([0, 0, 1, 1]) AS i, unnest([0, 1, 0, 1]) AS j
    FROM search_areas) box
