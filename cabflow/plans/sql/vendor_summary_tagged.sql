SELECT source_file, VendorID, sum(total_amount) AS total_amount_sum,
       sum(trip_distance) AS total_distance_sum, CAST(1 AS INTEGER) AS key
FROM trips GROUP BY source_file, VendorID
