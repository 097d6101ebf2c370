WITH d AS (
  SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime),
                      date_trunc('second', tpep_dropoff_datetime)) / 60.0 AS ride_duration_minutes
  FROM trips)
SELECT *, fare_amount / NULLIF(ride_duration_minutes, 0) AS fare_per_minute FROM d
