"""Daily vendor totals that follow the landed files, also when corrected ones land.

Under a store, ``files`` holds the totals of each landed file and ``totals``
those of all files together.  A file that lands again replaces its own totals;
the others are added up from what is stored, so their trips aren't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.time import calendar_date
from cabflow.schema import PICKUP
from cabflow.sources import sinks

KEYS = ["pickup_date", "VendorID"]


def take_in(trips: DataFrame, files: DataFrame, store: str) -> None:
    """Bring the totals in ``store`` up to date with landed files.

    ``trips`` has the rows of these files as they now are, and the only column
    of ``files`` their keys: a file may have no trips left.  Taking in a file
    twice changes nothing, so a run that stopped halfway is simply repeated.
    Groups without trips leave the totals.  Revenue skips nulls.
    """
    per_file = trips.groupBy("source_file", calendar_date(F.col(PICKUP)).alias("pickup_date"), "VendorID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    # A row without trips makes sure that every file's earlier totals are replaced.
    landed = files.toDF("source_file").distinct().select(
        "source_file", *[F.lit(None).cast(per_file.schema[k].dataType).alias(k) for k in KEYS], F.lit(0).cast("long").alias("trips"), F.lit(None).cast("double").alias("revenue")
    )
    sinks.replace_partitions(per_file.unionByName(landed), f"{store}/files", "source_file")
    stored = sinks.read_partitioned(trips.sparkSession, f"{store}/files", per_file.schema)
    totals = stored.groupBy(*KEYS).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")).where("trips > 0")
    totals.write.mode("overwrite").parquet(f"{store}/totals")


def daily_totals(spark: SparkSession, store: str) -> DataFrame:
    """The stored totals: pickup_date, VendorID, trips, revenue."""
    return spark.read.parquet(f"{store}/totals")


def before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each group of the totals ``before`` beside what has become of it; 0 trips if it is gone."""
    now = after.toDF("date", "vendor", "trips_after", "revenue_after")
    same = before["pickup_date"].eqNullSafe(now["date"]) & before["VendorID"].eqNullSafe(now["vendor"])
    return before.join(now, same, "left").select(
        *KEYS,
        F.col("trips").alias("trips_before"),
        F.col("revenue").alias("revenue_before"),
        F.coalesce("trips_after", F.lit(0)).alias("trips_after"),
        "revenue_after",
    )
