SELECT source_file, VendorID, sum(total_amount) AS total_amount_sum,
       sum(trip_distance) AS total_distance_sum, count(*) AS trips
FROM trips GROUP BY ALL
