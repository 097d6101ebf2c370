SELECT object_key, 'not a trip file' AS reason FROM landed_objects
WHERE NOT (starts_with(object_key, 'data/ingest/') AND ends_with(object_key, '.parquet'))
UNION ALL
SELECT object_key, 'no trip rows' FROM landed_objects
WHERE starts_with(object_key, 'data/ingest/') AND ends_with(object_key, '.parquet')
  AND object_key NOT IN (SELECT source_file FROM trips)
