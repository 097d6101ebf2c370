WITH h AS (SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
           FROM trips WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour_start) AS r FROM h)
SELECT PULocationID, hour_start, trips FROM k WHERE r = 1
