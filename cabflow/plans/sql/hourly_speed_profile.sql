WITH d AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, trip_distance,
         date_diff('second', date_trunc('second', tpep_pickup_datetime),
                   date_trunc('second', tpep_dropoff_datetime)) AS secs
  FROM trips)
SELECT pickup_hour, count(*) AS trips, sum(trip_distance) AS distance, sum(secs) / 3600.0 AS hours,
       sum(trip_distance) / (sum(secs) / 3600.0) AS avg_speed_mph
FROM d WHERE trip_distance > 0 AND trip_distance < 100 AND secs > 0 AND secs <= 21600
GROUP BY ALL
