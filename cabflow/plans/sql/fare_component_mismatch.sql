WITH e AS (
  SELECT *, round(coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
                + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
                + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
                + coalesce(airport_fee, 0), 2) AS expected_total
  FROM trips)
SELECT *, total_amount - expected_total AS difference FROM e
WHERE total_amount IS NOT NULL AND abs(total_amount - expected_total) > 0.005
