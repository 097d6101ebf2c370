SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(tip_amount / fare_amount) AS avg_tip_ratio
FROM trips
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
  AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
