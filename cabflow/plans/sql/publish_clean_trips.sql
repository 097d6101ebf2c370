WITH valid AS (
  SELECT t.* FROM trips t
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime AND VendorID IS NOT NULL
    AND PULocationID IN (SELECT LocationID FROM taxi_zones) AND coalesce(trip_distance >= 0, true)
    AND coalesce(date_trunc('month', tpep_pickup_datetime) =
        try_strptime(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d'), true)
),
once AS (SELECT * EXCLUDE (source_file), min(source_file) AS source_file FROM valid GROUP BY ALL),
timed AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS ride_duration_seconds
  FROM once
)
SELECT t.*, fare_amount / nullif(ride_duration_seconds / 60.0::DOUBLE, 0) AS fare_per_minute,
       p.Borough AS PU_Borough, p.Zone AS PU_Zone, d.Borough AS DO_Borough, d.Zone AS DO_Zone
FROM timed t
LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
