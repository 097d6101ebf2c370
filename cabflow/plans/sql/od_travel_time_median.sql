WITH d AS (SELECT PULocationID, DOLocationID,
                  date_diff('second', date_trunc('second', tpep_pickup_datetime),
                            date_trunc('second', tpep_dropoff_datetime)) AS secs
           FROM trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
SELECT PULocationID, DOLocationID, count(*) AS trips, median(secs) AS median_seconds
FROM d WHERE secs > 0 GROUP BY ALL
