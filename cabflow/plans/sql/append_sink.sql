WITH v AS (SELECT source_file, VendorID, sum(total_amount) AS total_amount_sum,
                  sum(trip_distance) AS total_distance_sum FROM trips GROUP BY ALL),
p AS (SELECT source_file, VendorID, PULocationID, sum(trip_distance) AS total_distance_sum_pu
      FROM trips GROUP BY ALL),
e AS (
SELECT t.*, v.total_amount_sum, v.total_distance_sum, p.total_distance_sum_pu
FROM trips t
LEFT JOIN v ON t.source_file = v.source_file AND t.VendorID = v.VendorID
LEFT JOIN p ON t.source_file = p.source_file AND t.VendorID = p.VendorID
           AND t.PULocationID = p.PULocationID)
SELECT * FROM e
UNION ALL
SELECT * FROM e WHERE starts_with(source_file, 'data/ingest/legacy/')
