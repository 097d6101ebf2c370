WITH rides AS (
  SELECT z.Borough, t.tpep_pickup_datetime AS a, t.tpep_dropoff_datetime AS b
  FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime) t
  LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
),
days AS (
  SELECT Borough, a, b, unnest(generate_series(a::DATE, (b - INTERVAL 1 MICROSECOND)::DATE, INTERVAL 1 DAY))::DATE AS ride_date
  FROM rides
),
cut AS (
  SELECT Borough, ride_date, greatest(a, ride_date::TIMESTAMP) AS a, least(b, ride_date::TIMESTAMP + INTERVAL 1 DAY) AS b
  FROM days
),
changes AS (
  SELECT Borough, ride_date, moment, sum(change) AS change
  FROM (SELECT Borough, ride_date, a AS moment, 1 AS change FROM cut UNION ALL SELECT Borough, ride_date, b, -1 FROM cut)
  GROUP BY ALL
),
running AS (SELECT Borough, ride_date, moment, sum(change) OVER (PARTITION BY Borough, ride_date ORDER BY moment) AS n FROM changes)
SELECT Borough, ride_date, max(n)::BIGINT AS peak_rides, arg_min(moment, (-n, moment)) AS peak_at
FROM running GROUP BY Borough, ride_date
