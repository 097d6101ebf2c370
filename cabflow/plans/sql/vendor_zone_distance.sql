SELECT source_file, VendorID, PULocationID, sum(trip_distance) AS total_distance_sum_pu
FROM trips GROUP BY ALL
