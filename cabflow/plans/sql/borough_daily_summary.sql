SELECT z.Borough, CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(t.total_amount) AS revenue, sum(t.trip_distance) AS distance
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY ALL
