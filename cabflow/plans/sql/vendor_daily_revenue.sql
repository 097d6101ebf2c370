SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM trips GROUP BY ALL
