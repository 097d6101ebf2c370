WITH d AS (
  SELECT *, count(*) AS n FROM trips GROUP BY ALL
), m AS (
  SELECT *, CAST(strptime(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS fm
  FROM d
)
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN VendorID IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_vendor,
  CAST(sum(CASE WHEN PULocationID IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_pickup_zone,
  CAST(sum(CASE WHEN tpep_pickup_datetime IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_pickup_time,
  CAST(sum(CASE WHEN tpep_dropoff_datetime = tpep_pickup_datetime THEN n ELSE 0 END) AS BIGINT) AS zero_duration,
  CAST(sum(CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN n ELSE 0 END) AS BIGINT) AS negative_duration,
  CAST(sum(CASE WHEN trip_distance = 0 THEN n ELSE 0 END) AS BIGINT) AS zero_distance,
  CAST(sum(CASE WHEN trip_distance < 0 THEN n ELSE 0 END) AS BIGINT) AS negative_distance,
  CAST(sum(CASE WHEN tpep_pickup_datetime IS NOT NULL
                 AND date_trunc('month', tpep_pickup_datetime) <> fm THEN n ELSE 0 END) AS BIGINT) AS outside_month,
  CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM m GROUP BY source_file
