SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS window_start, count(*) AS trips
FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
