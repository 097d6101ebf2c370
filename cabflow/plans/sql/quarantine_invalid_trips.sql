WITH m AS (
  SELECT t.*, z.LocationID AS known,
         CAST(strptime(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d') AS DATE) AS fm
  FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
), r AS (
  SELECT * EXCLUDE (known, fm), list_filter([
    CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time' END,
    CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration' END,
    CASE WHEN VendorID IS NULL THEN 'missing_vendor' END,
    CASE WHEN known IS NULL THEN 'unknown_zone' END,
    CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
    CASE WHEN tpep_pickup_datetime IS NOT NULL AND date_trunc('month', tpep_pickup_datetime) <> fm
         THEN 'outside_month' END], lambda x: x IS NOT NULL) AS reasons
  FROM m
)
SELECT *, len(reasons) = 0 AS is_valid FROM r
