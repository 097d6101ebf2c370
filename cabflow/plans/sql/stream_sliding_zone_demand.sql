WITH w AS (
  SELECT PULocationID, total_amount,
         time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS b
  FROM trips WHERE tpep_pickup_datetime IS NOT NULL),
x AS (SELECT PULocationID, total_amount, b AS window_start FROM w
      UNION ALL
      SELECT PULocationID, total_amount, b - INTERVAL 15 MINUTE FROM w)
SELECT PULocationID, window_start, count(*) AS trips, sum(total_amount) AS revenue FROM x GROUP BY ALL
