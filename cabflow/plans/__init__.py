"""Runnable queries and jobs: each query function takes (spark, data_dir).

``data_dir`` is a folder holding the landed tables as Parquet
(``trip_records``, ``trip_records_legacy``, ``taxi_zones``, ``landed_objects``,
``arrival_notices``).
"""
