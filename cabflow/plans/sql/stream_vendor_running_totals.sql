SELECT VendorID, count(*) AS trips, sum(total_amount) AS total_amount_sum,
       sum(trip_distance) AS total_distance_sum
FROM trips GROUP BY ALL
