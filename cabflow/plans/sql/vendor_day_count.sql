SELECT source_file, VendorID, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS day, count(*) AS count
FROM trips GROUP BY ALL
