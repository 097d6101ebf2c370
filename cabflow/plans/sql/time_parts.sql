SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour
FROM trips
