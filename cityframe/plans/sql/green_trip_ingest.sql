SELECT lpep_pickup_datetime AS pickup_ts, CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour,
  pickup_longitude AS lon, pickup_latitude AS lat FROM green_trips WHERE (pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude) AND abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90)
