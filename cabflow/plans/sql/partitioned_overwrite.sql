SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM trips
