WITH d AS (
  SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
         CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
         CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         date_diff('second', date_trunc('second', tpep_pickup_datetime),
                   date_trunc('second', tpep_dropoff_datetime)) AS ride_duration_seconds
  FROM trips)
SELECT *, ride_duration_seconds / 60.0 AS ride_duration_minutes,
       fare_amount / NULLIF(ride_duration_seconds / 60.0, 0) AS fare_per_minute,
       fare_amount / NULLIF(trip_distance, 0) AS fare_per_distance
FROM d
