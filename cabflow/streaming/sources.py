"""Streaming sources over landed tables and files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.trips import TRIP_TABLES, canonical_trips


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching the table's Parquet file or folder, usable as a stream source path."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of a landed table; its schema is taken from the table itself."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(data_dir, name))


def trip_stream(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = TRIP_TABLES,
    with_order: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Canonical trips of both layouts as one stream.

    Each layout is its own file source (their Parquet types differ), made
    canonical and unioned.  With ``with_order`` a ``_stream_order`` struct
    (table rank, arrival time and path of the file, row index in it) records
    stored row order.  ``max_files_per_trigger`` bounds the files that a
    micro-batch reads from each table; set it to what the cluster handles well.
    """
    out = None
    for rank, table in enumerate(tables):
        raw = table_stream(spark, data_dir, table, max_files_per_trigger)
        if with_order:
            place = [F.col(f"_metadata.{c}") for c in ("file_modification_time", "file_path", "row_index")]
            raw = raw.select("*", F.struct(F.lit(rank).alias("table"), *place).alias("_stream_order"))
        trips = canonical_trips(raw, keep_extra=with_order)
        out = trips if out is None else out.unionByName(trips)
    return out
