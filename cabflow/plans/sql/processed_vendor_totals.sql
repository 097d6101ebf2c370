SELECT VendorID, sum(total_amount) AS total_amount, sum(trip_distance) AS total_distance,
       count(DISTINCT source_file) AS files
FROM trips WHERE VendorID IS NOT NULL GROUP BY ALL
