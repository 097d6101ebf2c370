WITH r AS (
  SELECT unnest(from_json(body, '{"Records":[{"s3":{"bucket":{"name":"VARCHAR"},"object":{"key":"VARCHAR"}}}]}').Records) AS rec
  FROM arrival_notices WHERE json_valid(body)),
k AS (SELECT rec.s3.bucket.name AS bucket, url_decode(replace(rec.s3.object.key, '+', ' ')) AS key FROM r),
d AS (SELECT key AS object_key, count(*) AS deliveries FROM k
      WHERE bucket = 'tripyard-landing' AND starts_with(key, 'data/ingest/') AND ends_with(key, '.parquet')
      GROUP BY ALL),
l AS (SELECT DISTINCT object_key FROM landed_objects
      WHERE starts_with(object_key, 'data/ingest/') AND ends_with(object_key, '.parquet')),
c AS (SELECT object_key FROM l UNION SELECT object_key FROM d),
t AS (SELECT source_file, count(*) AS n FROM trips GROUP BY ALL)
SELECT c.object_key, c.object_key IN (SELECT object_key FROM l) AS listed,
       coalesce(d.deliveries, 0) AS deliveries, coalesce(t.n, 0) AS trip_rows
FROM c LEFT JOIN d ON c.object_key = d.object_key LEFT JOIN t ON c.object_key = t.source_file
