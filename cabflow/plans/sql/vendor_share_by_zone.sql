WITH p AS (SELECT PULocationID, VendorID, count(*) AS trips FROM trips GROUP BY ALL)
SELECT *, trips / sum(trips) OVER (PARTITION BY PULocationID) AS share FROM p
