WITH named AS (
  SELECT date_trunc('month', t.tpep_pickup_datetime)::DATE AS pickup_month, z.Borough, t.VendorID, t.payment_type,
         t.total_amount, t.tip_amount, t.PULocationID
  FROM trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
)
SELECT concat_ws(',', CASE WHEN grouping(pickup_month) = 0 THEN 'pickup_month' END, CASE WHEN grouping(Borough) = 0 THEN 'Borough' END,
                 CASE WHEN grouping(VendorID) = 0 THEN 'VendorID' END, CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END) AS level,
       pickup_month, Borough, VendorID, payment_type, count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips,
       count(DISTINCT PULocationID) AS active_zones
FROM named
GROUP BY CUBE (pickup_month, Borough, VendorID, payment_type)
