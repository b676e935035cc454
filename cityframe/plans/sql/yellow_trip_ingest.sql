SELECT pickup_datetime, dropoff_datetime, pickup_longitude AS pickup_lon, pickup_latitude AS pickup_lat,
  dropoff_longitude AS dropoff_lon, dropoff_latitude AS dropoff_lat, passenger_count, trip_distance, fare_amount, total_amount
FROM yellow_trips WHERE (pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude) AND abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90) AND (dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND NOT isnan(dropoff_longitude) AND NOT isnan(dropoff_latitude) AND abs(dropoff_longitude) <= 180 AND abs(dropoff_latitude) <= 90)
