WITH r AS (
  SELECT unnest(from_json(body, '{"Records":[{"s3":{"bucket":{"name":"VARCHAR"},"object":{"key":"VARCHAR"}}}]}').Records) AS rec
  FROM arrival_notices WHERE json_valid(body)),
t AS (
  SELECT * FROM trips WHERE source_file IN (
    SELECT url_decode(replace(rec.s3.object.key, '+', ' ')) FROM r
    WHERE rec.s3.bucket.name = 'tripyard-landing' AND starts_with(url_decode(replace(rec.s3.object.key, '+', ' ')), 'data/ingest/'))),
v AS (SELECT source_file, VendorID, sum(total_amount) AS total_amount_sum, sum(trip_distance) AS total_distance_sum FROM t GROUP BY ALL),
p AS (SELECT source_file, VendorID, PULocationID, sum(trip_distance) AS total_distance_sum_pu FROM t GROUP BY ALL)
SELECT t.*, v.total_amount_sum, v.total_distance_sum, p.total_distance_sum_pu
FROM t
LEFT JOIN v ON t.source_file = v.source_file AND t.VendorID = v.VendorID
LEFT JOIN p ON t.source_file = p.source_file AND t.VendorID = p.VendorID AND t.PULocationID = p.PULocationID
