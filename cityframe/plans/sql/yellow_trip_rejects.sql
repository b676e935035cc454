SELECT pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  CASE WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL
       THEN 'null_coordinate' ELSE 'out_of_range' END AS reason
FROM yellow_trips WHERE NOT coalesce((pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude) AND abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90) AND (dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_longitude) AND NOT isnan(dropoff_latitude) AND abs(dropoff_longitude) <= 180 AND abs(dropoff_latitude) <= 90), false)
