SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, count(*) AS trips,
       sum(total_amount) AS revenue, sum(trip_distance) AS distance,
       avg(passenger_count) AS avg_passengers
FROM trips GROUP BY ALL
