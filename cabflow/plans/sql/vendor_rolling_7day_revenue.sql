WITH d AS (SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
                  sum(total_amount) AS revenue
           FROM trips WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT a.VendorID, a.pickup_date, a.revenue, sum(b.revenue) AS revenue_7d
FROM d a JOIN d b ON a.VendorID = b.VendorID
  AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.VendorID, a.pickup_date, a.revenue
