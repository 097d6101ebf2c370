SELECT *, 'tripyard-landing' AS bucket, regexp_extract(source_file, '([^/]*)$', 1) AS file_name
FROM trips
