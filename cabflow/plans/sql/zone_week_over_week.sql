WITH w AS (SELECT PULocationID, CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start,
                  count(*) AS trips
           FROM trips WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT a.PULocationID, a.week_start, a.trips, coalesce(b.trips, 0) AS prev_trips,
       a.trips - coalesce(b.trips, 0) AS change
FROM w a LEFT JOIN w b ON a.PULocationID = b.PULocationID
  AND b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)
