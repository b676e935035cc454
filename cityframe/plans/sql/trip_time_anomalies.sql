WITH r AS (
  SELECT 'yellow' AS fleet, pickup_datetime AS p, dropoff_datetime AS d FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
)
SELECT fleet, CAST(date_trunc('month', p) AS DATE) AS month, CAST(count(*) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE d = p) AS BIGINT) AS zero_duration, CAST(count(*) FILTER (WHERE d < p) AS BIGINT) AS negative_duration
FROM r GROUP BY ALL
