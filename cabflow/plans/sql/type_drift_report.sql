SELECT source_file, 'passenger_count' AS column_name, count(*) AS failed,
       list_sort(list_distinct(list(passenger_count))) AS bad_values
FROM trip_records_legacy
WHERE passenger_count IS NOT NULL AND TRY_CAST(trim(passenger_count) AS DOUBLE) IS NULL
GROUP BY source_file
