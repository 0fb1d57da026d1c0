-- The size and length of each street feature.
-- uses: street_line_segments
SELECT layer_id, feature_idx, city, street_name, max(line_no)::INT AS n_lines,
    (count(*) + max(line_no))::INT AS n_positions,
    sum(2 * 6371000 * asin(sqrt(sin(radians(lat2 - lat1) / 2) ^ 2
        + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lon2 - lon1) / 2) ^ 2))) AS length_m
FROM street_line_segments GROUP BY ALL
