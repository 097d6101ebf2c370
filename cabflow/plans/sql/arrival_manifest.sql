WITH r AS (
  SELECT unnest(from_json(body, '{"Records":[{"s3":{"bucket":{"name":"VARCHAR"},"object":{"key":"VARCHAR"}}}]}').Records) AS rec
  FROM arrival_notices WHERE json_valid(body)),
k AS (SELECT rec.s3.bucket.name AS bucket, url_decode(replace(rec.s3.object.key, '+', ' ')) AS key FROM r)
SELECT DISTINCT bucket, key, bucket || '/' || key AS path
FROM k WHERE bucket IS NOT NULL AND key IS NOT NULL AND starts_with(key, 'data/ingest/')
