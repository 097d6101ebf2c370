SELECT PULocationID, DOLocationID, count(*) AS trips_estimate
FROM trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY ALL ORDER BY trips_estimate DESC, PULocationID, DOLocationID LIMIT 20
