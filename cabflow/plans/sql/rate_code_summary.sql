SELECT RatecodeID, count(*) AS trips, avg(fare_amount) AS avg_fare,
       count(*) / (SELECT count(*) FROM trips) AS share
FROM trips GROUP BY ALL
