SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(trim(passenger_count) AS DOUBLE) AS passenger_count, trip_distance,
       CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
       CAST(Airport_fee AS DOUBLE) AS airport_fee, source_file
FROM trip_records_legacy
