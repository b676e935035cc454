SELECT lpep_pickup_datetime, pickup_latitude, pickup_longitude,
  CASE WHEN pickup_latitude IS NULL OR pickup_longitude IS NULL THEN 'null_coordinate' ELSE 'out_of_range' END AS reason
FROM green_trips WHERE NOT coalesce((pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude) AND abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90), false)
