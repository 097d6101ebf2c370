"""Reading drifted trip files, the append sink and joins on differently named keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.attach import attach
from cabflow.schema import TRIP_SCHEMA
from cabflow.sources.trips import load_trip_tables, read_trip_files


def _base(spark, odd_dir):
    t = load_trip_tables(spark, odd_dir).where(F.col("source_file").contains("2024-03-000-02"))
    return t.drop("source_file")


def test_files_of_different_layouts_load_together(spark, odd_dir, scratch):
    base = _base(spark, odd_dir).limit(200).cache()
    a = base
    b = base.withColumns({
        "passenger_count": F.col("passenger_count").cast("bigint"),
        "RatecodeID": F.col("RatecodeID").cast("bigint"),
        "congestion_surcharge": F.col("congestion_surcharge").cast("float"),
        "airport_fee": F.lit(None).cast("int"),
    })
    c = base.withColumns({
        "passenger_count": F.col("passenger_count").cast("int"),
        "RatecodeID": F.col("RatecodeID").cast("int"),
    }).withColumnRenamed("airport_fee", "Airport_fee")
    d = base.withColumn("passenger_count", F.lit("x")).drop("congestion_surcharge", "airport_fee")
    paths = {}
    for name, df in (("a.parquet", a), ("b.parquet", b), ("c c.parquet", c), ("d.parquet", d)):
        paths[name] = os.path.join(scratch, name)
        df.coalesce(1).write.parquet(paths[name])
    bad = os.path.join(scratch, "bad.parquet")
    with open(bad, "w") as fh:
        fh.write("not parquet")  # made-up corrupt file for the test
    keys = {p: n for n, p in paths.items()}
    trips, rejects, failures = read_trip_files(spark, list(paths.values()) + [bad], source_names=keys)
    assert [p for p, _ in rejects] == [bad]
    assert [(f.name, f.dataType) for f in trips.schema] == [(f.name, f.dataType) for f in TRIP_SCHEMA]
    assert trips.count() == 4 * 200
    by_file = {r["source_file"] for r in trips.select("source_file").distinct().collect()}
    assert by_file == set(paths)
    d_rows = trips.where(F.col("source_file").endswith("d.parquet"))
    assert d_rows.where("passenger_count IS NOT NULL OR airport_fee IS NOT NULL").count() == 0
    failed = {(r[0], r[1]) for r in failures.select("source_file", "column_name").distinct().collect()}
    assert failed == {("d.parquet", "passenger_count")}
    c_fee = trips.where(F.col("source_file").endswith("c c.parquet")).agg(F.count("airport_fee")).first()[0]
    assert c_fee == base.agg(F.count("airport_fee")).first()[0]


def test_files_of_one_layout_are_read_in_one_scan_and_bad_ones_start_no_job(spark, odd_dir, scratch):
    rows = _base(spark, odd_dir).limit(30).toPandas()
    names = {f"{scratch}/{n}.parquet": f"{n}.parquet" for n in ("a", "b (1)", "c%20d", "é")}
    for n, path in enumerate(names, 1):
        rows[:n].to_parquet(path, index=False, coerce_timestamps="us")
    bad = f"{scratch}/bad.parquet"
    with open(bad, "w") as fh:
        fh.write("not parquet")  # made-up corrupt file for the test
    spark.sparkContext.setJobGroup("bad file", "")
    assert [p for p, _ in read_trip_files(spark, [bad]).rejects] == [bad]
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("bad file")
    trips = read_trip_files(spark, [*names, bad], names, landed_file="landed").trips
    assert trips._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    found = {tuple(r) for r in trips.groupBy("landed", "source_file").count().collect()}
    assert found == {(key, key, n) for n, key in enumerate(names.values(), 1)}


def test_attach_with_mapped_keys(spark):
    trips = spark.createDataFrame(
        [(1, 10, 1.0), (1, 20, 2.0), (None, 10, 3.0), (2, None, 4.0)], "VendorID long, PULocationID long, d double"
    )
    summary = spark.createDataFrame(
        [(1, 10, 5.0), (None, 10, 9.0), (2, None, 7.0)], "VendorID_pu long, PULocationID_pu long, s double"
    )
    out = attach(trips, summary, {"VendorID": "VendorID_pu", "PULocationID": "PULocationID_pu"})
    got = sorted((r["d"], r["s"]) for r in out.collect())
    assert got == [(1.0, 5.0), (2.0, None), (3.0, None), (4.0, None)]
    assert out.schema["s"].dataType == T.DoubleType()


def test_lineage_from_uri_and_landed_path(spark, scratch):
    from cabflow.operators.lineage import with_landed_path, with_lineage

    df = spark.createDataFrame(
        [("s3a://lake/data/ingest/yellow_tripdata_2024-04-000-03 (1).parquet",), ("data/ingest/x.parquet",)],
        "p string",
    )
    got = {r["file_name"]: r["bucket"] for r in with_lineage(df, "p").collect()}
    assert got == {"x.parquet": None, "yellow_tripdata_2024-04-000-03 (1).parquet": "lake"}
    dest = os.path.join(scratch, "a b+c.parquet")
    spark.range(3).coalesce(1).write.parquet(dest)
    paths = {r[0] for r in with_landed_path(spark.read.parquet(dest)).select("landed_path").collect()}
    assert len(paths) == 1 and "a b+c.parquet/" in paths.pop()


def test_object_keys_relative_to_bucket_root():
    from cabflow.functions.paths import object_key

    assert object_key("s3a://lake/data/ingest/a b.parquet", "s3a://lake") == "data/ingest/a b.parquet"
    assert object_key("file:/tmp/land/data/ingest/x.parquet", "/tmp/land/") == "data/ingest/x.parquet"
    assert object_key("/elsewhere/x.parquet", "/tmp/land") == "/elsewhere/x.parquet"


def test_command_line_runner(spark, small_dir, scratch):
    from cabflow.run import main

    out = os.path.join(scratch, "kpis")
    main(["plans.reports.monthly_kpis", small_dir, out])
    assert spark.read.parquet(out).count() > 0
