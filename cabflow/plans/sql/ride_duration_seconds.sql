SELECT *, date_diff('second', date_trunc('second', tpep_pickup_datetime),
                    date_trunc('second', tpep_dropoff_datetime)) AS ride_duration_seconds
FROM trips
