SELECT pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude, total_amount, copies
FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM yellow_trips GROUP BY ALL)
WHERE copies >= 2
