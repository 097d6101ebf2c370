WITH u AS (
  SELECT 'PULocationID' AS column_name, PULocationID AS zone_id, source_file FROM trips
  UNION ALL
  SELECT 'DOLocationID', DOLocationID, source_file FROM trips)
SELECT column_name, zone_id, count(*) AS trips, count(DISTINCT source_file) AS files
FROM u WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY ALL
