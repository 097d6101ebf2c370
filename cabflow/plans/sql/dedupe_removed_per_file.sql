WITH k AS (SELECT min(source_file) AS source_file FROM trips
           GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
                    trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
                    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                    improvement_surcharge, total_amount, congestion_surcharge, airport_fee),
kept AS (SELECT source_file, count(*) AS kept FROM k GROUP BY ALL),
r AS (SELECT source_file, count(*) AS rows FROM trips GROUP BY ALL)
SELECT r.source_file, r.rows, coalesce(kept.kept, 0) AS kept, r.rows - coalesce(kept.kept, 0) AS removed
FROM r LEFT JOIN kept ON r.source_file = kept.source_file
