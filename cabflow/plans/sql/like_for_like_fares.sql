WITH kept AS (
  SELECT PULocationID AS pu, DOLocationID AS d, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, fare_amount
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM trips)
  WHERE fare_amount > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL),
usual AS (SELECT pu, d, month, exp(avg(ln(fare_amount))) AS fare FROM kept GROUP BY ALL)
SELECT k.month, count(*) AS trips, count(u.fare) AS matched_trips, 100 * exp(avg(ln(k.fare_amount / u.fare))) AS fare_index
FROM kept k LEFT JOIN usual u ON u.pu = k.pu AND u.d = k.d AND u.month = k.month - INTERVAL 1 MONTH
GROUP BY k.month
