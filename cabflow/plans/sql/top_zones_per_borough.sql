WITH r AS (SELECT PULocationID, sum(total_amount) AS revenue FROM trips
           WHERE PULocationID IS NOT NULL GROUP BY ALL),
k AS (SELECT z.Borough, z.LocationID, z.Zone, r.revenue,
             row_number() OVER (PARTITION BY z.Borough ORDER BY r.revenue DESC NULLS LAST, z.LocationID) AS rank
      FROM taxi_zones z JOIN r ON z.LocationID = r.PULocationID)
SELECT Borough, CAST(rank AS INTEGER) AS rank, LocationID, Zone, revenue FROM k WHERE rank <= 5
