WITH rides AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
),
gaps AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS moment,
         coalesce(epoch_us(tpep_pickup_datetime) - epoch_us(lag(tpep_pickup_datetime) OVER w) > 300000000, true) AS apart
  FROM rides
  WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
),
numbered AS (
  SELECT PULocationID, DOLocationID,
         sum(apart::INT) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY moment) AS chain
  FROM gaps
),
chains AS (SELECT PULocationID, DOLocationID, chain, count(*) AS n FROM numbered GROUP BY ALL)
SELECT PULocationID, DOLocationID, sum(n)::BIGINT AS rides, sum(n // 2)::BIGINT AS cabs_saved,
       2 * sum(n // 2)::DOUBLE / sum(n) AS shared_part
FROM chains GROUP BY PULocationID, DOLocationID
