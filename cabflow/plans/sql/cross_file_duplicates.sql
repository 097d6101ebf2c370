WITH tf AS (SELECT DISTINCT * FROM trips)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared
FROM tf a JOIN tf b
  ON a.source_file < b.source_file
 AND a.VendorID IS NOT DISTINCT FROM b.VendorID
 AND a.tpep_pickup_datetime IS NOT DISTINCT FROM b.tpep_pickup_datetime
 AND a.tpep_dropoff_datetime IS NOT DISTINCT FROM b.tpep_dropoff_datetime
 AND a.passenger_count IS NOT DISTINCT FROM b.passenger_count
 AND a.trip_distance IS NOT DISTINCT FROM b.trip_distance
 AND a.RatecodeID IS NOT DISTINCT FROM b.RatecodeID
 AND a.store_and_fwd_flag IS NOT DISTINCT FROM b.store_and_fwd_flag
 AND a.PULocationID IS NOT DISTINCT FROM b.PULocationID
 AND a.DOLocationID IS NOT DISTINCT FROM b.DOLocationID
 AND a.payment_type IS NOT DISTINCT FROM b.payment_type
 AND a.fare_amount IS NOT DISTINCT FROM b.fare_amount
 AND a.extra IS NOT DISTINCT FROM b.extra
 AND a.mta_tax IS NOT DISTINCT FROM b.mta_tax
 AND a.tip_amount IS NOT DISTINCT FROM b.tip_amount
 AND a.tolls_amount IS NOT DISTINCT FROM b.tolls_amount
 AND a.improvement_surcharge IS NOT DISTINCT FROM b.improvement_surcharge
 AND a.total_amount IS NOT DISTINCT FROM b.total_amount
 AND a.congestion_surcharge IS NOT DISTINCT FROM b.congestion_surcharge
 AND a.airport_fee IS NOT DISTINCT FROM b.airport_fee
GROUP BY ALL
