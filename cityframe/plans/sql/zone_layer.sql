SELECT feature_index AS zone_id, neighborhood, borough, CASE json_extract_string(geometry, '$.type')
    WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
    WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polygons
FROM neighborhoods
