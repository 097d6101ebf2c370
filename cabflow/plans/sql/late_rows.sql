WITH m AS (
  SELECT *, CAST(strptime(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS file_month
  FROM trips)
SELECT *, CAST((year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime))
             - (year(file_month) * 12 + month(file_month)) AS INTEGER) AS months_off
FROM m
WHERE tpep_pickup_datetime IS NOT NULL AND date_trunc('month', tpep_pickup_datetime) <> file_month
