WITH ends AS (
  SELECT PULocationID AS LocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS up, 0 AS off FROM trips
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM trips
),
hours AS (
  SELECT LocationID, hour_start, sum(up)::BIGINT AS pickups, sum(off)::BIGINT AS dropoffs
  FROM ends WHERE LocationID IS NOT NULL AND hour_start IS NOT NULL
  GROUP BY LocationID, hour_start
)
SELECT *, dropoffs - pickups AS net,
       (sum(dropoffs - pickups) OVER (PARTITION BY LocationID, hour_start::DATE ORDER BY hour_start))::BIGINT AS net_since_midnight
FROM hours
