"""Jobs that write the processed dataset, publish it as a table and query it.

Queries here write into a fresh folder under the session's shared
checkpoint location and return what they read back, so each run is
independent of earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.paths import file_month, object_key
from cabflow.operators import enrich, quality
from cabflow.operators.arrivals import arrival_manifest, is_trip_file_key, notice_reconciliation as reconcile
from cabflow.operators.attach import PART, attach, fits_broadcast, parts_for, pin
from cabflow.operators.features import with_duration_seconds, with_fare_per_minute, with_pickup_date
from cabflow.operators.lookup import with_zone_names
from cabflow.schema import TRIP_COLUMN_NAMES
from cabflow.session import scratch_dir, stored
from cabflow.sources import sinks
from cabflow.sources.tables import read_arrival_notices, read_landed_objects, read_table, read_taxi_zones
from cabflow.sources.trips import canonical_trips, damaged_files, load_trip_tables, read_trip_files

LANDING_BUCKET = "tripyard-landing"
LEGACY_PREFIX = "data/ingest/legacy/"

# What became of a landed file.
FILE_LOG = "object_key string, rows long, reason string"

# Landed files that one run of a job takes.
FILES_PER_RUN = 1000

# Ad hoc SQL over the published table: per-file vendor totals repeat on every
# trip, so take them once per (file, vendor) before adding files up.
PROCESSED_VENDOR_TOTALS_SQL = """
SELECT VendorID,
       sum(total_amount_sum)   AS total_amount,
       sum(total_distance_sum) AS total_distance,
       count(*)                AS files
FROM (
  SELECT source_file, VendorID,
         any_value(total_amount_sum)   AS total_amount_sum,
         any_value(total_distance_sum) AS total_distance_sum
  FROM IDENTIFIER(:table)
  WHERE VendorID IS NOT NULL
  GROUP BY source_file, VendorID
)
GROUP BY VendorID
"""


def write_by_file(job: Callable[[DataFrame], DataFrame], trips: DataFrame, processed_dir: str) -> DataFrame:
    """Run a job and replace its files' rows in ``processed_dir``; returns the job's rows.

    The hourly and the vendor job lay their rows out by file themselves, which saves a shuffle,
    or find trips from :func:`lay_out_by_file` laid out already.
    """
    own = job in (enrich.enrich_hourly, enrich.enrich_vendor)
    enriched = job(trips, lay_out="source_file") if own else job(trips.drop(PART))
    sinks.replace_partitions(enriched, processed_dir, "source_file", laid_out=own)
    return enriched


def run_hourly_job(trips: DataFrame, processed_dir: str) -> DataFrame:
    """Enrich trips with per-file totals and write them, one partition per landed file.

    A file that is processed again replaces its earlier rows (dynamic
    partition overwrite by ``source_file``).  Returns the schema-checked
    read-back of everything in ``processed_dir``.
    """
    enriched = write_by_file(enrich.enrich_hourly, trips, processed_dir)
    return sinks.read_partitioned(trips.sparkSession, processed_dir, enriched.schema)


def run_vendor_job(trips: DataFrame, processed_dir: str) -> DataFrame:
    """The vendor job's counterpart of :func:`run_hourly_job`, into its own folder.

    Its output has other columns than the hourly job's, so it never shares a
    folder with it.
    """
    enriched = write_by_file(enrich.enrich_vendor, trips, processed_dir)
    return sinks.read_partitioned(trips.sparkSession, processed_dir, enriched.schema)


def process_landed_files(
    spark: SparkSession,
    paths: list[str],
    bucket_root: str,
    processed_dir: str,
    rejects_path: str,
    reports_dir: str | None = None,
    job: Callable[[DataFrame], DataFrame] = enrich.enrich_hourly,
    log_path: str | None = None,
) -> int:
    """Run a job on landed trip files; report what a load must see.

    ``job`` adds the per-file totals: ``enrich_hourly`` or ``enrich_vendor``.

    Each file's ``source_file`` is its key relative to ``bucket_root`` (unless
    the file carries the column itself).  Unreadable files, also those with
    damaged data behind a whole footer, files without a needed column and
    non-trip files are written to ``rejects_path`` with the reason and the
    others still load; what an earlier version of a rejected file left in
    ``processed_dir`` stays.  The files are read once, whether some are bad or
    not.  ``log_path`` gets a row for each file: object_key, the rows it added
    and the reason if it was rejected.  With ``reports_dir`` the load also
    writes, per file, the quality report (``quality/``) and the count of raw
    values that failed conversion per drifting column (``conversion/``), each
    replacing the file's earlier report.  Returns the number of rejected files.
    """
    keys = {p: object_key(p, bucket_root) for p in paths}
    landed = read_trip_files(spark, paths, source_names=keys, landed_file="landed_file")
    reasons = {keys[p]: reason for p, reason in landed.rejects}
    rows: dict[str, int] = {}
    if landed.trips is not None:
        with stored(landed.trips, "landed") as trips:
            rows = dict(trips.groupBy("landed_file").count().collect())
            damaged = damaged_files(spark, rows, {p: k for p, k in keys.items() if k not in reasons})
            reasons |= dict.fromkeys(damaged, "unreadable: damaged data")
            rows = {key: n for key, n in rows.items() if key not in reasons}
            if rows:
                whole = F.col("landed_file").isin(*rows)
                _write_landed(trips.where(whole), landed.failures.where(whole), job, processed_dir, reports_dir)
    rejected = spark.createDataFrame(list(reasons.items()), "object_key string, reason string")
    rejected.write.mode("overwrite").parquet(rejects_path)
    if log_path:
        log = [(key, rows.get(key, 0), reasons.get(key)) for key in keys.values()]
        spark.createDataFrame(log, FILE_LOG).write.mode("overwrite").parquet(log_path)
    return len(reasons)


def _write_landed(
    trips: DataFrame, failures: DataFrame, job: Callable[[DataFrame], DataFrame], processed_dir: str, reports_dir: str | None
) -> None:
    trips = trips.drop("landed_file")
    write_by_file(job, trips, processed_dir)
    if reports_dir:
        sinks.replace_partitions(quality.file_quality_report(trips), f"{reports_dir}/quality", "source_file")
        failed = failures.groupBy("source_file", "column_name").agg(F.count(F.lit(1)).alias("failed"))
        sinks.replace_partitions(failed, f"{reports_dir}/conversion", "source_file")


def lay_out_by_file(trips: DataFrame, landed_dir: str) -> DataFrame:
    """Trips written with a folder for each landed file, so that a run reads only its own files.

    They are stored as a table in buckets by ``PART``, a further column of the result.  So
    Spark knows which trips lie together, and jobs and the removal of repeated rows don't
    shuffle them again.
    """
    spark = trips.sparkSession
    name = f"landed_{uuid.uuid4().hex}"
    parts = parts_for(trips, "source_file", "PULocationID")
    dealt = trips.withColumn(PART, parts.part).repartition(parts.tasks, PART)
    writer = dealt.write.partitionBy("source_file").option("path", landed_dir)
    writer.bucketBy(parts.tasks, PART).saveAsTable(name)
    # Where a zone has too many trips for one task, jobs must deal them anew.
    return spark.table(name).select(*trips.columns, *([PART] if parts.by_key else []))


def run_on_files(
    trips: DataFrame,
    keys: DataFrame,
    processed_dir: str,
    job: Callable[[DataFrame], DataFrame] = enrich.enrich_hourly,
    files_per_run: int = FILES_PER_RUN,
    rejects_dir: str | None = None,
) -> None:
    """Run a job on the trips of chosen landed files, some files at a time.

    ``keys`` has one column, the files' keys; order and repeats don't matter.
    ``trips`` should be laid out by file (:func:`lay_out_by_file`): a run then
    opens no other folders.  A file's rows in ``processed_dir`` are
    replaced.  Keys without trips are written to ``rejects_dir`` with the reason.
    """
    spark = trips.sparkSession
    names = keys.toDF("key").where("key is not null").distinct().orderBy("key").toLocalIterator()
    run = 0
    while chosen := [r["key"] for r in islice(names, files_per_run)]:
        some = trips.where(F.col("source_file").isin(chosen))
        found = {r[0] for r in some.select("source_file").distinct().collect()}
        if found:
            write_by_file(job, some, processed_dir)
        if rejects_dir:
            missing = [(key, "no trip rows" if key.endswith(".parquet") else "not a trip file") for key in chosen if key not in found]
            spark.createDataFrame(missing, "object_key string, reason string").write.mode("overwrite").parquet(f"{rejects_dir}/run={run}")
        run += 1


def arrival_manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_manifest(read_arrival_notices(spark, data_dir))


def notice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(
        read_landed_objects(spark, data_dir),
        read_arrival_notices(spark, data_dir),
        load_trip_tables(spark, data_dir),
        bucket=LANDING_BUCKET,
    )


def notified_trips(trips: DataFrame, notices: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Trips of files named by notifications from ``bucket`` under the ingest prefix."""
    return trips_of_files(trips, arrival_manifest(notices).where(F.col("bucket") == bucket).select("key"))


def trips_of_files(trips: DataFrame, keys: DataFrame) -> DataFrame:
    """Trips whose landed file is named by the only column of ``keys``.

    The keys, one row per file, are size-checked and joined as a semi join.
    """
    keys = pin(keys.toDF("_key"))
    n = keys.count()
    keys = F.broadcast(keys) if fits_broadcast(n, keys.schema, keys.sparkSession) else keys
    return trips.join(keys, trips["source_file"] == keys["_key"], "left_semi")


def notice_driven_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """From notifications, run the hourly job on exactly the notified files.

    Redeliveries name a file more than once but the manifest is distinct, and
    the processed folder replaces a file's rows on reprocessing.
    """
    trips = notified_trips(load_trip_tables(spark, data_dir), read_arrival_notices(spark, data_dir))
    return run_hourly_job(trips, scratch_dir(spark, "processed-hourly"))


def missed_files(landed_objects: DataFrame, notices: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Keys of landed trip files that no notification from ``bucket`` names, also of those without trips."""
    landed = landed_objects.where(is_trip_file_key(F.col("object_key"))).select(F.col("object_key").alias("key"))
    notified = arrival_manifest(notices).where(F.col("bucket") == bucket).select("key")
    return landed.distinct().join(notified, "key", "left_anti")


def recover_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on exactly the files whose notification never arrived."""
    missed = missed_files(read_landed_objects(spark, data_dir), read_arrival_notices(spark, data_dir))
    trips = trips_of_files(load_trip_tables(spark, data_dir), missed)
    return run_hourly_job(trips, scratch_dir(spark, "processed-recovered"))


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs of the vendor job appended to one folder: all trips, then the older layout's files again."""
    dest = scratch_dir(spark, "processed-appended")
    trips = load_trip_tables(spark, data_dir)
    for run in (trips, trips.where(F.col("source_file").startswith(LEGACY_PREFIX))):
        enriched = enrich.enrich_vendor(run)
        sinks.append_trips(enriched, dest)
    return sinks.read_partitioned(spark, dest, enriched.schema)


def processed_replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed folder after every file landed again without its repeated rows.

    The second version of a file replaces the first; nothing of that is left.
    """
    dest = scratch_dir(spark, "processed-replayed")
    trips = lay_out_by_file(load_trip_tables(spark, data_dir), scratch_dir(spark, "landed"))
    run_hourly_job(trips, dest)
    return run_hourly_job(trips.distinct(), dest)


def partitioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trips written in one static overwrite partitioned by pickup_date, read back."""
    dated = with_pickup_date(load_trip_tables(spark, data_dir))
    dest = scratch_dir(spark, "trips-by-date")
    sinks.overwrite_by_date(dated, dest)
    return sinks.read_partitioned(spark, dest, dated.schema)


def publish_hourly(spark: SparkSession, data_dir: str) -> str:
    """Process every landed file with the hourly job into a table partitioned by pickup_date.

    Files of the current layout are written and the table registered first;
    legacy files are appended afterwards and become visible on refresh.
    Returns the table name.
    """
    dest = scratch_dir(spark, "processed-by-date")
    name = f"processed_trips_{uuid.uuid4().hex[:12]}"
    for i, table in enumerate(("trip_records", "trip_records_legacy")):
        batch = enrich.enrich_hourly(with_pickup_date(canonical_trips(read_table(spark, data_dir, table))), lay_out="pickup_date")
        batch.write.mode("append").partitionBy("pickup_date").parquet(dest)
        if i == 0:
            sinks.register_table(spark, name, dest)
        else:
            sinks.refresh_table(spark, name)
    return name


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the published hourly table after every file was processed."""
    return spark.table(publish_hourly(spark, data_dir))


def processed_vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor revenue and distance recovered by SQL from the published table."""
    name = publish_hourly(spark, data_dir)
    return spark.sql(PROCESSED_VENDOR_TOTALS_SQL, args={"table": name})


def enrich_hourly_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly job run once for the files of each month, as a backfill does, and the run of every row.

    Files that name no month form a run of their own.
    """
    root = scratch_dir(spark, "hourly-batches")
    trips = lay_out_by_file(load_trip_tables(spark, data_dir), f"{root}/landed")
    files = pin(trips.select("source_file").distinct().withColumn("batch", file_month(F.col("source_file"))))
    for (batch,) in files.select("batch").distinct().collect():
        run_on_files(trips, files.where(F.col("batch").eqNullSafe(F.lit(batch))).select("source_file"), f"{root}/processed")
    schema = enrich.enrich_hourly(trips.limit(0)).schema
    processed = sinks.read_partitioned(spark, f"{root}/processed", schema)
    return attach(processed, files, ["source_file"]).select(*schema.fieldNames(), "batch")


def balance_by_file(trips: DataFrame, quarantine: DataFrame, published: DataFrame) -> DataFrame:
    """For each landed file the rows read, quarantined, removed as repeats and published.

    Repeats are the rows read that are in neither table, so trips are only counted, not validated
    again.  Valid rows that name no file all count as repeats, and invalid ones only as read.
    """
    tables = {"read": trips, "quarantined": quarantine, "published": published}
    rows = reduce(DataFrame.union, [df.select("source_file", F.lit(name).alias("table")) for name, df in tables.items()])
    counts = rows.groupBy("source_file").agg(*[F.count_if(F.col("table") == name).alias(name) for name in tables])
    of_file = lambda name: F.when(F.col("source_file").isNotNull(), F.col(name)).otherwise(0)
    repeats = F.col("read") - F.col("quarantined") - of_file("published")
    return counts.select(
        "source_file", "read", of_file("quarantined").alias("quarantined"), repeats.alias("repeats"), of_file("published").alias("published")
    )


def publish_clean(trips: DataFrame, zones: DataFrame, dest: str, table: str) -> None:
    """Publish valid trips once each as ``table``, with pickup date, duration, fare rate and zone names.

    Under ``dest``, ``trips`` holds the table's files by pickup_date,
    ``quarantine`` the invalid rows with their reasons, and ``balance`` for each landed
    file the rows read, quarantined, removed as repeats and published.  A trip
    that several files repeat counts as published for the first by name.
    """
    spark = trips.sparkSession
    checked = quality.with_validation(trips, zones)
    checked.where("not is_valid").drop("is_valid").write.mode("overwrite").parquet(f"{dest}/quarantine")
    clean = quality.dedupe_trips(checked.where("is_valid").select(*TRIP_COLUMN_NAMES))
    # Trips move to the tasks that write their day before columns are added, which are then not shuffled.
    clean = with_pickup_date(clean).hint("rebalance", "pickup_date")
    clean = with_fare_per_minute(with_duration_seconds(clean)).drop("ride_duration_minutes")
    sinks.overwrite_by_date(with_zone_names(clean, zones, fields=["Borough", "Zone"]), f"{dest}/trips", laid_out=True)
    sinks.register_table(spark, table, f"{dest}/trips")
    balance = balance_by_file(trips, spark.read.parquet(f"{dest}/quarantine"), spark.table(table))
    balance.write.mode("overwrite").parquet(f"{dest}/balance")


def publish_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table that analysts query: valid trips of all landed files, once each."""
    name = f"clean_trips_{uuid.uuid4().hex[:12]}"
    publish_clean(load_trip_tables(spark, data_dir), read_taxi_zones(spark, data_dir), scratch_dir(spark, "clean-trips"), name)
    added = ["pickup_date", "ride_duration_seconds", "fare_per_minute", "PU_Borough", "PU_Zone", "DO_Borough", "DO_Zone"]
    return spark.table(name).select(*TRIP_COLUMN_NAMES, *added)
