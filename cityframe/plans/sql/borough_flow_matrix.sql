WITH trips_numbered AS (
  SELECT row_number() OVER () AS pid, * FROM yellow_trips
), polys AS (
  SELECT feature_index AS zone_id, CASE json_extract_string(geometry, '$.type')
      WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS p
  FROM neighborhoods
), parts AS (
  SELECT zone_id, generate_subscripts(p, 1) AS part_no, unnest(p) AS rings FROM polys WHERE p IS NOT NULL
), rings AS (
  SELECT zone_id, part_no, unnest(rings) AS ring FROM parts
), verts AS (
  SELECT zone_id, part_no, list_transform(ring, lambda v: [((300000.0 + (12287232.615120316 * pow((tan(pi() / 4 - radians(v[2]) / 2) / pow((1 - 0.08181919104281579 * sin(radians(v[2]))) / (1 + 0.08181919104281579 * sin(radians(v[2]))), 0.040909595521407896)), 0.6540820912038099)) * sin((0.6540820912038099 * radians(v[1] - (-74.0))))) / 0.3048006096012192), ((7462536.301142713 - (12287232.615120316 * pow((tan(pi() / 4 - radians(v[2]) / 2) / pow((1 - 0.08181919104281579 * sin(radians(v[2]))) / (1 + 0.08181919104281579 * sin(radians(v[2]))), 0.040909595521407896)), 0.6540820912038099)) * cos((0.6540820912038099 * radians(v[1] - (-74.0))))) / 0.3048006096012192)]) AS r FROM rings
), edges AS (
  SELECT zone_id, part_no, r[i][1] AS x1, r[i][2] AS y1, r[i + 1][1] AS x2, r[i + 1][2] AS y2
  FROM (SELECT zone_id, part_no, r, unnest(generate_series(1, len(r) - 1)) AS i FROM verts)
),
pts AS (
  SELECT *, ((300000.0 + (12287232.615120316 * pow((tan(pi() / 4 - radians(lat) / 2) / pow((1 - 0.08181919104281579 * sin(radians(lat))) / (1 + 0.08181919104281579 * sin(radians(lat))), 0.040909595521407896)), 0.6540820912038099)) * sin((0.6540820912038099 * radians(lon - (-74.0))))) / 0.3048006096012192) AS x, ((7462536.301142713 - (12287232.615120316 * pow((tan(pi() / 4 - radians(lat) / 2) / pow((1 - 0.08181919104281579 * sin(radians(lat))) / (1 + 0.08181919104281579 * sin(radians(lat))), 0.040909595521407896)), 0.6540820912038099)) * cos((0.6540820912038099 * radians(lon - (-74.0))))) / 0.3048006096012192) AS y FROM (SELECT pid * 2 AS pid, pickup_longitude AS lon, pickup_latitude AS lat FROM trips_numbered
  UNION ALL SELECT pid * 2 + 1, dropoff_longitude, dropoff_latitude FROM trips_numbered)
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) AND abs(lon) <= 180 AND abs(lat) < 90
), per_part AS (
  SELECT p.pid, e.zone_id, e.part_no,
    count(*) FILTER (WHERE (e.y1 > p.y) <> (e.y2 > p.y)
        AND (((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) > 0) = (e.y2 > e.y1)) AS crossings,
    bool_or(((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) = 0
        AND least(e.x1, e.x2) <= p.x AND p.x <= greatest(e.x1, e.x2)) AS on_edge
  FROM pts p JOIN edges e ON least(e.y1, e.y2) <= p.y AND p.y <= greatest(e.y1, e.y2)
  GROUP BY ALL
), zoned AS (
  SELECT pid, min(zone_id) AS zone_id FROM (
    SELECT pid, zone_id FROM per_part GROUP BY pid, zone_id
    HAVING bool_or(crossings % 2 = 1) AND NOT bool_or(on_edge))
  GROUP BY pid
), ends AS (
  SELECT t.*, zp.zone_id AS pickup_zone, zd.zone_id AS dropoff_zone FROM trips_numbered t
  LEFT JOIN zoned zp ON zp.pid = t.pid * 2 LEFT JOIN zoned zd ON zd.pid = t.pid * 2 + 1
), pairs AS (
  SELECT e.*, a.borough AS pickup_borough, b.neighborhood AS dropoff_neighborhood, b.borough AS dropoff_borough
  FROM ends e JOIN neighborhoods a ON a.feature_index = e.pickup_zone JOIN neighborhoods b ON b.feature_index = e.dropoff_zone
)
, c AS (SELECT pickup_borough, dropoff_borough, count(*) AS n FROM pairs GROUP BY pickup_borough, dropoff_borough)
SELECT pickup_borough, dropoff_borough, CAST(n AS BIGINT) AS trips, n * 100.0 / sum(n) OVER (PARTITION BY pickup_borough) AS share_pct FROM c
