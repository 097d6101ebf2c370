"""Readers for landed trip files and the lookup, listing and notice tables, and sinks."""

from cabflow.sources.tables import (
    read_arrival_notices,
    read_landed_objects,
    read_table,
    read_taxi_zones,
)
from cabflow.sources.trips import canonical_trips, load_trip_tables, read_trip_files

__all__ = [
    "canonical_trips",
    "load_trip_tables",
    "read_arrival_notices",
    "read_landed_objects",
    "read_table",
    "read_taxi_zones",
    "read_trip_files",
]
