SELECT PULocationID, DOLocationID, count(*) AS trips, sum(fare_amount) AS fare,
       sum(trip_distance) AS distance
FROM trips GROUP BY ALL
