-- The segments of all usable street features.
WITH layers AS (
    SELECT layer_id, city, CASE WHEN json_valid(geojson) THEN
        CASE WHEN (geojson ->> '$.type') = 'FeatureCollection'
            THEN json_extract(geojson, '$.features[*]') END END AS features
    FROM street_layers
), features AS (
    SELECT layer_id, feature_idx, city, nullif(feature ->> '$.properties.name', '') AS street_name,
        CASE feature ->> '$.geometry.type'
            WHEN 'MultiLineString' THEN (feature -> '$.geometry.coordinates')::TEXT
            WHEN 'LineString' THEN '[' || (feature -> '$.geometry.coordinates') || ']'
        END AS numbers,
        try_cast(numbers::JSON AS DOUBLE[][][]) AS lines
    FROM (
        SELECT layer_id, city, unnest(features) AS feature,
            (generate_subscripts(features, 1) - 1)::INT AS feature_idx
        FROM layers)
), lines AS (
    SELECT * FROM (
        SELECT * EXCLUDE (numbers, lines), unnest(lines) AS line,
            generate_subscripts(lines, 1) AS line_no
        FROM features WHERE NOT regexp_matches(numbers, '"|null|true|false'))
    QUALIFY bool_and(coalesce(
        len(line) >= 2 AND list_min([coalesce(list_count(spot), 0) FOR spot IN line]) >= 2, false))
        OVER (PARTITION BY layer_id, feature_idx)
)
SELECT * EXCLUDE (a, b), a[1] AS lon1, a[2] AS lat1, b[1] AS lon2, b[2] AS lat2
FROM (SELECT * EXCLUDE (line), unnest(line[:-2]) AS a, unnest(line[2:]) AS b FROM lines)
