WITH d AS (
  SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime),
                      date_trunc('second', tpep_dropoff_datetime)) AS ride_duration_seconds
  FROM trips)
SELECT *, trip_distance / (ride_duration_seconds / 3600.0) AS speed_mph FROM d
WHERE ride_duration_seconds > 0 AND trip_distance / (ride_duration_seconds / 3600.0) > 100
