"""Streaming trip queries, each run until caught up and read back.

Aggregations run in update mode: every micro-batch emits the keys it
changed, written by batch id; the current result is the last update per
key.  No watermark is set where late rows must still count, so state is
bounded by the number of keys (zones x windows, vendors), not by rows.
Each function takes ``(spark, data_dir)`` and uses a fresh checkpoint and
output folder under the session's shared checkpoint location; the
``*_stream`` functions take explicit folders so a deployment can resume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.arrivals import INGEST_PREFIX, notice_records
from cabflow.operators.attach import sized_for_join
from cabflow.operators.features import with_pickup_date
from cabflow.schema import PICKUP, TRIP_COLUMN_NAMES, TRIP_IDENTITY_COLUMNS, TRIP_SCHEMA
from cabflow.session import scratch_dir
from cabflow.sources.tables import read_taxi_zones
from cabflow.streaming.sinks import (
    batch_dir,
    changelog_writer,
    latest_per_key,
    read_changelog,
    run_until_caught_up,
)
from cabflow.streaming.sources import table_stream, trip_stream

# Trips of one pickup date that a task takes.
ROWS_PER_TASK = 500_000


def _folders(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_dir(spark, label)
    return f"{root}/checkpoint", f"{root}/out"


def _aggregate_to_changelog(stream: DataFrame, checkpoint: str, dest: str) -> T.StructType:
    run_until_caught_up(stream, checkpoint, changelog_writer(dest), output_mode="update")
    return stream.schema


def zone_hour_counts_stream(trips: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Pickups per zone in tumbling one-hour windows of wall-clock pickup time."""
    counts = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", F.window(PICKUP, "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    schema = _aggregate_to_changelog(counts, checkpoint, dest)
    log = read_changelog(trips.sparkSession, dest, schema)
    return latest_per_key(log, ["PULocationID", "window_start"], ["trips"])


def stream_zone_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = _folders(spark, "stream-zone-hour")
    return zone_hour_counts_stream(trip_stream(spark, data_dir), checkpoint, dest)


def sliding_zone_demand_stream(trips: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Pickups and revenue per zone in 30-minute windows sliding every 15 minutes."""
    demand = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", F.window(PICKUP, "30 minutes", "15 minutes").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    schema = _aggregate_to_changelog(demand, checkpoint, dest)
    log = read_changelog(trips.sparkSession, dest, schema)
    return latest_per_key(log, ["PULocationID", "window_start"], ["trips", "revenue"])


def stream_sliding_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = _folders(spark, "stream-sliding")
    return sliding_zone_demand_stream(trip_stream(spark, data_dir), checkpoint, dest)


def vendor_running_totals_stream(trips: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Trips, revenue and distance per vendor over everything seen so far."""
    totals = trips.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.sum("trip_distance").alias("total_distance_sum"),
    )
    schema = _aggregate_to_changelog(totals, checkpoint, dest)
    log = read_changelog(trips.sparkSession, dest, schema)
    return latest_per_key(log, ["VendorID"], ["trips", "total_amount_sum", "total_distance_sum"])


def stream_vendor_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = _folders(spark, "stream-vendor")
    return vendor_running_totals_stream(trip_stream(spark, data_dir), checkpoint, dest)


def dedupe_stream(trips: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """One row per distinct trip: the first copy in stream order, written once.

    Copies of a trip differ only in ``source_file``.  Each micro-batch keeps
    the earliest copy by ``_stream_order`` and drops the trips that earlier
    batches wrote, also before a restart, so the output folder never holds a
    trip twice.  Copies share their pickup date, and the output is laid out by it, so a
    batch only reads what was written for its own dates.
    """
    spark = trips.sparkSession
    trip_hash = F.xxhash64(*TRIP_IDENTITY_COLUMNS)
    written = T.StructType([*TRIP_SCHEMA.fields, T.StructField("pickup_date", T.DateType())])

    def emit(batch: DataFrame, batch_id: int) -> None:
        dated = with_pickup_date(batch)
        dates = dict(dated.groupBy("pickup_date").count().collect())
        parts = math.ceil(max(dates.values(), default=1) / ROWS_PER_TASK)
        # Copies share date and part, so trips are grouped where they are written from.
        dated = dated.withColumn("_part", F.pmod(trip_hash, F.lit(parts))).repartition("pickup_date", "_part")
        first = dated.groupBy("pickup_date", "_part", *TRIP_IDENTITY_COLUMNS)
        new = first.agg(F.min_by("source_file", "_stream_order").alias("source_file"))
        try:
            old = read_changelog(spark, dest, written).where(F.col("batch") != batch_id)
            known = F.col("pickup_date").isin([d for d in dates if d])
            old = old.where(known | F.col("pickup_date").isNull() if None in dates else known).select("*", trip_hash.alias("_trip")).alias("old")
            new = new.select("*", trip_hash.alias("_trip")).alias("new")
            same = F.col("new._trip") == F.col("old._trip")
            for c in TRIP_IDENTITY_COLUMNS:
                same &= F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
            new = new.join(old, same, "left_anti").hint("rebalance", "pickup_date")
        except Exception as exc:  # no trip written yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        new.select(*TRIP_COLUMN_NAMES, "pickup_date").write.mode("overwrite").partitionBy("pickup_date").parquet(batch_dir(dest, batch_id))

    run_until_caught_up(trips, checkpoint, emit, output_mode="append")
    return read_changelog(spark, dest, written).select(*TRIP_COLUMN_NAMES)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = _folders(spark, "stream-dedupe")
    return dedupe_stream(trip_stream(spark, data_dir, with_order=True), checkpoint, dest)


def zone_enrichment_stream(trips: DataFrame, zones: DataFrame, checkpoint: str, dest: str) -> DataFrame:
    """Stream-static join attaching pickup and dropoff borough and zone names."""
    lookup = sized_for_join(zones.select("LocationID", "Borough", "Zone").where("LocationID IS NOT NULL"))
    out = trips.select(*TRIP_COLUMN_NAMES)
    for id_col, prefix in (("PULocationID", "PU_"), ("DOLocationID", "DO_")):
        side = lookup.select(
            F.col("LocationID").alias(f"_{prefix}id"),
            F.col("Borough").alias(f"{prefix}Borough"),
            F.col("Zone").alias(f"{prefix}Zone"),
        )
        out = out.join(side, out[id_col] == side[f"_{prefix}id"], "left").drop(f"_{prefix}id")
    run_until_caught_up(out, checkpoint, changelog_writer(dest), output_mode="append")
    schema = out.schema
    return read_changelog(trips.sparkSession, dest, schema).select(*schema.fieldNames())


def stream_zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = _folders(spark, "stream-zones")
    return zone_enrichment_stream(trip_stream(spark, data_dir), read_taxi_zones(spark, data_dir), checkpoint, dest)


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("first_received", T.TimestampType()),
    ]
)


def arrival_manifest_stream(notices: DataFrame, checkpoint: str, dest: str, prefix: str = INGEST_PREFIX) -> DataFrame:
    """Emit each file path under ``prefix`` once, with the earliest delivery time.

    Notices arrive in received_at order.  Within a micro-batch the earliest
    delivery per path is taken; a path already in the manifest (earlier
    batches, also before a restart) is not emitted again.  The manifest holds
    one row per file, so the check reads file metadata, never trip rows.
    """
    spark = notices.sparkSession

    def emit(batch: DataFrame, batch_id: int) -> None:
        recs = notice_records(batch, keep=("received_at",)).where(F.col("key").startswith(prefix))
        first = recs.groupBy(F.concat_ws("/", "bucket", "key").alias("path")).agg(
            F.min_by(F.struct("bucket", "key"), F.col("received_at")).alias("_bk"),
            F.min("received_at").alias("first_received"),
        ).select("_bk.bucket", "_bk.key", "path", "first_received")
        try:
            seen = read_changelog(spark, dest, MANIFEST_SCHEMA).where(F.col("batch") != batch_id)
            first = first.join(seen.select("path"), "path", "left_anti").select(*MANIFEST_SCHEMA.fieldNames())
        except Exception as exc:  # no manifest written yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
        first.write.mode("overwrite").parquet(batch_dir(dest, batch_id))

    run_until_caught_up(notices, checkpoint, emit, output_mode="append")
    return read_changelog(spark, dest, MANIFEST_SCHEMA).select(*MANIFEST_SCHEMA.fieldNames())


def stream_arrival_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, dest = _folders(spark, "stream-manifest")
    return arrival_manifest_stream(table_stream(spark, data_dir, "arrival_notices"), checkpoint, dest)
