SELECT source_file, VendorID, sum(trip_distance) AS total_distance_sum FROM trips GROUP BY ALL
