WITH polys AS (
  SELECT feature_index AS zone_id, CASE json_extract_string(geometry, '$.type')
      WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS p
  FROM neighborhoods
), parts AS (
  SELECT zone_id, generate_subscripts(p, 1) AS part_no, unnest(p) AS rings FROM polys WHERE p IS NOT NULL
), rings AS (
  SELECT zone_id, part_no, unnest(rings) AS ring FROM parts
), verts AS (
  SELECT zone_id, part_no, list_transform(ring, lambda v: [v[1], v[2]]) AS r FROM rings
), edges AS (
  SELECT zone_id, part_no, r[i][1] AS x1, r[i][2] AS y1, r[i + 1][1] AS x2, r[i + 1][2] AS y2
  FROM (SELECT zone_id, part_no, r, unnest(generate_series(1, len(r) - 1)) AS i FROM verts)
),
pts AS (
  SELECT *, lon AS x, lat AS y FROM (SELECT row_number() OVER () AS pid, lpep_pickup_datetime AS ts, pickup_longitude AS lon, pickup_latitude AS lat FROM green_trips WHERE hour(lpep_pickup_datetime) = 10)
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
)
SELECT z.zone_id, CAST(count(*) AS BIGINT) AS pickups FROM zoned z WHERE true GROUP BY z.zone_id
