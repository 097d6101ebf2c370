SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM trips
