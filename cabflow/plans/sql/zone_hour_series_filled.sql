WITH g AS (
  SELECT z.LocationID, h.hour_start
  FROM taxi_zones z,
       (SELECT unnest(range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00',
                            INTERVAL 1 HOUR)) AS hour_start) h),
c AS (SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS n
      FROM trips GROUP BY ALL)
SELECT g.LocationID, g.hour_start, coalesce(c.n, 0) AS trips
FROM g LEFT JOIN c ON g.LocationID = c.PULocationID AND g.hour_start = c.hour_start
