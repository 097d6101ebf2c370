SELECT CAST(CASE WHEN trip_distance IS NULL THEN NULL
                 WHEN trip_distance < 0 THEN -1
                 WHEN trip_distance >= 20 THEN 20
                 ELSE floor(trip_distance) END AS INTEGER) AS bucket,
       count(*) AS trips, count(*) / (SELECT count(*) FROM trips) AS share
FROM trips GROUP BY ALL
