WITH RECURSIVE total AS (SELECT count(*) AS n FROM trips),
pairs AS (
  SELECT least(PULocationID, DOLocationID) AS a, greatest(PULocationID, DOLocationID) AS b, count(*) AS w
  FROM trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <> DOLocationID
  GROUP BY ALL),
links AS (
  SELECT a, b FROM pairs, total WHERE w >= 0.0005 * total.n
  UNION ALL
  SELECT b, a FROM pairs, total WHERE w >= 0.0005 * total.n),
nodes AS (
  SELECT PULocationID AS id FROM trips WHERE PULocationID IS NOT NULL
  UNION
  SELECT DOLocationID FROM trips WHERE DOLocationID IS NOT NULL),
reach(src, dst) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.src, l.b FROM reach r JOIN links l ON r.dst = l.a)
SELECT src AS LocationID, min(dst) AS component, count(*) AS size FROM reach GROUP BY src
