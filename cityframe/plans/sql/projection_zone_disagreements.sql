WITH polys_p AS (
  SELECT feature_index AS zone_id, CASE json_extract_string(geometry, '$.type')
      WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS p
  FROM neighborhoods
), parts_p AS (
  SELECT zone_id, generate_subscripts(p, 1) AS part_no, unnest(p) AS rings FROM polys_p WHERE p IS NOT NULL
), rings_p AS (
  SELECT zone_id, part_no, unnest(rings) AS ring FROM parts_p
), verts_p AS (
  SELECT zone_id, part_no, list_transform(ring, lambda v: [((300000.0 + (12287232.615120316 * pow((tan(pi() / 4 - radians(v[2]) / 2) / pow((1 - 0.08181919104281579 * sin(radians(v[2]))) / (1 + 0.08181919104281579 * sin(radians(v[2]))), 0.040909595521407896)), 0.6540820912038099)) * sin((0.6540820912038099 * radians(v[1] - (-74.0))))) / 0.3048006096012192), ((7462536.301142713 - (12287232.615120316 * pow((tan(pi() / 4 - radians(v[2]) / 2) / pow((1 - 0.08181919104281579 * sin(radians(v[2]))) / (1 + 0.08181919104281579 * sin(radians(v[2]))), 0.040909595521407896)), 0.6540820912038099)) * cos((0.6540820912038099 * radians(v[1] - (-74.0))))) / 0.3048006096012192)]) AS r FROM rings_p
), edges_p AS (
  SELECT zone_id, part_no, r[i][1] AS x1, r[i][2] AS y1, r[i + 1][1] AS x2, r[i + 1][2] AS y2
  FROM (SELECT zone_id, part_no, r, unnest(generate_series(1, len(r) - 1)) AS i FROM verts_p)
),
pts_p AS (
  SELECT *, ((300000.0 + (12287232.615120316 * pow((tan(pi() / 4 - radians(lat) / 2) / pow((1 - 0.08181919104281579 * sin(radians(lat))) / (1 + 0.08181919104281579 * sin(radians(lat))), 0.040909595521407896)), 0.6540820912038099)) * sin((0.6540820912038099 * radians(lon - (-74.0))))) / 0.3048006096012192) AS x, ((7462536.301142713 - (12287232.615120316 * pow((tan(pi() / 4 - radians(lat) / 2) / pow((1 - 0.08181919104281579 * sin(radians(lat))) / (1 + 0.08181919104281579 * sin(radians(lat))), 0.040909595521407896)), 0.6540820912038099)) * cos((0.6540820912038099 * radians(lon - (-74.0))))) / 0.3048006096012192) AS y FROM (SELECT row_number() OVER () AS pid, lpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat FROM green_trips)
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND abs(lon) <= 180 AND abs(lat) < 90
), per_part_p AS (
  SELECT p.pid, e.zone_id, e.part_no,
    count(*) FILTER (WHERE (e.y1 > p.y) <> (e.y2 > p.y)
        AND (((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) > 0) = (e.y2 > e.y1)) AS crossings,
    bool_or(((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) = 0
        AND least(e.x1, e.x2) <= p.x AND p.x <= greatest(e.x1, e.x2)) AS on_edge
  FROM pts_p p JOIN edges_p e ON least(e.y1, e.y2) <= p.y AND p.y <= greatest(e.y1, e.y2)
  GROUP BY ALL
), zoned_p AS (
  SELECT pid, min(zone_id) AS zone_id FROM (
    SELECT pid, zone_id FROM per_part_p GROUP BY pid, zone_id
    HAVING bool_or(crossings % 2 = 1) AND NOT bool_or(on_edge))
  GROUP BY pid
),
polys_u AS (
  SELECT feature_index AS zone_id, CASE json_extract_string(geometry, '$.type')
      WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS p
  FROM neighborhoods
), parts_u AS (
  SELECT zone_id, generate_subscripts(p, 1) AS part_no, unnest(p) AS rings FROM polys_u WHERE p IS NOT NULL
), rings_u AS (
  SELECT zone_id, part_no, unnest(rings) AS ring FROM parts_u
), verts_u AS (
  SELECT zone_id, part_no, list_transform(ring, lambda v: [v[1], v[2]]) AS r FROM rings_u
), edges_u AS (
  SELECT zone_id, part_no, r[i][1] AS x1, r[i][2] AS y1, r[i + 1][1] AS x2, r[i + 1][2] AS y2
  FROM (SELECT zone_id, part_no, r, unnest(generate_series(1, len(r) - 1)) AS i FROM verts_u)
),
pts_u AS (
  SELECT *, lon AS x, lat AS y FROM (SELECT row_number() OVER () AS pid, lpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat FROM green_trips)
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND abs(lon) <= 180 AND abs(lat) < 90
), per_part_u AS (
  SELECT p.pid, e.zone_id, e.part_no,
    count(*) FILTER (WHERE (e.y1 > p.y) <> (e.y2 > p.y)
        AND (((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) > 0) = (e.y2 > e.y1)) AS crossings,
    bool_or(((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) = 0
        AND least(e.x1, e.x2) <= p.x AND p.x <= greatest(e.x1, e.x2)) AS on_edge
  FROM pts_u p JOIN edges_u e ON least(e.y1, e.y2) <= p.y AND p.y <= greatest(e.y1, e.y2)
  GROUP BY ALL
), zoned_u AS (
  SELECT pid, min(zone_id) AS zone_id FROM (
    SELECT pid, zone_id FROM per_part_u GROUP BY pid, zone_id
    HAVING bool_or(crossings % 2 = 1) AND NOT bool_or(on_edge))
  GROUP BY pid
)
, src AS (SELECT row_number() OVER () AS pid, lpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat FROM green_trips)
SELECT s.ts AS lpep_pickup_datetime, s.lon AS pickup_longitude, s.lat AS pickup_latitude,
       CAST(zp.zone_id AS BIGINT) AS zone_projected, CAST(zu.zone_id AS BIGINT) AS zone_lonlat
FROM src s LEFT JOIN zoned_p zp ON zp.pid = s.pid LEFT JOIN zoned_u zu ON zu.pid = s.pid
WHERE zp.zone_id IS DISTINCT FROM zu.zone_id
