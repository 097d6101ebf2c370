WITH ends AS (
  SELECT PULocationID AS LocationID, 'pickup' AS direction, tpep_pickup_datetime, total_amount, airport_fee FROM trips
  UNION ALL
  SELECT DOLocationID, 'dropoff', tpep_pickup_datetime, total_amount, airport_fee FROM trips)
SELECT LocationID, direction, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
       count(*) AS trips, sum(total_amount) AS revenue, sum(airport_fee) AS airport_fees
FROM ends
WHERE LocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airport')
GROUP BY ALL
