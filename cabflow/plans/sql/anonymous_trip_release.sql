WITH t AS (
  SELECT row_number() OVER () AS id, PULocationID, DOLocationID, p.Borough AS PU_Borough, d.Borough AS DO_Borough,
         tpep_pickup_datetime AS picked, fare_amount, trip_distance
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM trips)
  LEFT JOIN taxi_zones p ON p.LocationID = PULocationID LEFT JOIN taxi_zones d ON d.LocationID = DOLocationID),
a AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY PULocationID, DOLocationID, date_trunc('hour', picked)) >= 10 AS out FROM t),
b AS MATERIALIZED (SELECT * EXCLUDE (out), count(*) OVER (PARTITION BY PU_Borough, DO_Borough, date_trunc('hour', picked)) >= 10 AS out FROM a WHERE NOT out),
c AS MATERIALIZED (SELECT * EXCLUDE (out), count(*) OVER (PARTITION BY PU_Borough, DO_Borough, date_trunc('day', picked)) >= 10 AS out FROM b WHERE NOT out),
d AS MATERIALIZED (SELECT * EXCLUDE (out), count(*) OVER (PARTITION BY PU_Borough, DO_Borough, date_trunc('month', picked)) >= 10 AS out FROM c WHERE NOT out),
released AS (
  SELECT 1 AS level, PULocationID, DOLocationID, PU_Borough, DO_Borough, date_trunc('hour', picked) AS pickup_from, fare_amount, trip_distance FROM a WHERE out
  UNION ALL SELECT 2, NULL, NULL, PU_Borough, DO_Borough, date_trunc('hour', picked), fare_amount, trip_distance FROM b WHERE out
  UNION ALL SELECT 3, NULL, NULL, PU_Borough, DO_Borough, date_trunc('day', picked), fare_amount, trip_distance FROM c WHERE out
  UNION ALL SELECT 4, NULL, NULL, PU_Borough, DO_Borough, date_trunc('month', picked), fare_amount, trip_distance FROM d WHERE out)
SELECT level, PULocationID, DOLocationID, PU_Borough, DO_Borough, CAST(pickup_from AS TIMESTAMP) AS pickup_from,
       count(*) AS trips, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM released GROUP BY level, PULocationID, DOLocationID, PU_Borough, DO_Borough, pickup_from
