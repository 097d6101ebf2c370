SELECT *, fare_amount / NULLIF(trip_distance, 0) AS fare_per_distance FROM trips
