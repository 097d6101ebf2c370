"""cabflow: Spark-native analytics for landed taxi-trip files.

The library reads trip files of either layout, reconciles drifted column
types, derives calendar, duration and fare-rate features, attaches per-file
group totals to every trip, validates and deduplicates records, publishes the
result as partitioned tables for Spark SQL and ingests new files as they land
with Structured Streaming.  Every operator is a DataFrame transformation that
Catalyst plans; Python runs only at the edges.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
