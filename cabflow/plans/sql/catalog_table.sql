WITH t AS (
  SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
         CAST(day(tpep_pickup_datetime) AS INTEGER) AS day,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour
  FROM trips),
v AS (SELECT source_file, VendorID, sum(total_amount) AS total_amount_sum,
             sum(trip_distance) AS total_distance_sum FROM t GROUP BY ALL),
z AS (SELECT source_file, PULocationID, year, month, day, hour, count(*) AS cnt FROM t GROUP BY ALL)
SELECT t.PULocationID, t.year, t.month, t.day, t.hour, t.VendorID, t.tpep_pickup_datetime,
       t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance, t.RatecodeID,
       t.store_and_fwd_flag, t.DOLocationID, t.payment_type, t.fare_amount, t.extra, t.mta_tax,
       t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount,
       t.congestion_surcharge, t.airport_fee, t.source_file, v.total_amount_sum,
       v.total_distance_sum, z.cnt AS count,
       CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date
FROM t
LEFT JOIN v ON t.source_file = v.source_file AND t.VendorID = v.VendorID
LEFT JOIN z ON t.source_file = z.source_file AND t.PULocationID = z.PULocationID
           AND t.year = z.year AND t.month = z.month AND t.day = z.day AND t.hour = z.hour
