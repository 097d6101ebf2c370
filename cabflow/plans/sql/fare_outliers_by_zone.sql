WITH m AS (SELECT PULocationID, median(fare_amount) AS zone_median FROM trips
           WHERE PULocationID IS NOT NULL AND fare_amount IS NOT NULL GROUP BY ALL),
a AS (SELECT t.PULocationID, m.zone_median, median(abs(t.fare_amount - m.zone_median)) AS mad
      FROM trips t JOIN m ON t.PULocationID = m.PULocationID
      WHERE t.fare_amount IS NOT NULL GROUP BY ALL)
SELECT t.*, a.zone_median, a.mad FROM trips t JOIN a ON t.PULocationID = a.PULocationID
WHERE t.fare_amount IS NOT NULL AND a.mad > 0 AND abs(t.fare_amount - a.zone_median) > 5 * a.mad
