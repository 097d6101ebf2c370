SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips, sum(total_amount) AS revenue
FROM trips GROUP BY ALL
