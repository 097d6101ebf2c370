SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee, source_file
FROM trip_records
UNION ALL
SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(trim(passenger_count) AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
       store_and_fwd_flag, CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, CAST(congestion_surcharge AS DOUBLE),
       CAST(Airport_fee AS DOUBLE), source_file
FROM trip_records_legacy
