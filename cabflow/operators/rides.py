"""Rides over time: sharing, rides under way and where cabs gather.

A zone or a borough may hold a large part of all trips.  So trips are first
reduced within short spans of time, and only what is left of a span, a few rows
whatever the number of trips, is put in order over the whole period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.time import calendar_date, hour_start, month_start
from cabflow.operators.lookup import with_zone_names
from cabflow.schema import DROPOFF, PICKUP, TRIP_IDENTITY_COLUMNS


def distinct_rides(trips: DataFrame) -> DataFrame:
    """Every ride once, however many files and rows repeat it, without its file."""
    return trips.select(*TRIP_IDENTITY_COLUMNS).distinct()


def _chains(starts: DataFrame, keys: list[str], within: list[str], gap: Column, rides: Column) -> DataFrame:
    """Join starts in order of time, where the next one begins at most ``gap`` after the one before has ended.

    ``starts`` has ``first`` and ``last`` times; chains end with a group of ``within``.
    """
    order = Window.partitionBy(*within).orderBy("first", "last")
    apart = F.coalesce(F.col("first") > F.lag("last").over(order) + gap, F.lit(True))
    chain = F.sum(F.col("apart").cast("int")).over(order)
    numbered = starts.withColumn("apart", apart).withColumn("chain", chain)
    return numbered.groupBy(*within, "chain").agg(F.min("first").alias("first"), F.max("last").alias("last"), rides.alias("rides")).select(
        *keys, "first", "last", "rides"
    )


def ride_pooling_savings(trips: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Cabs that sharing could save for each pickup and dropoff zone: rides, cabs_saved, shared_part.

    Two rides share a cab if both zones are equal and they start at most ``gap_seconds`` apart.
    Rides in a row that do so form a chain, and the most pairs are found by
    pairing neighbours: half of a chain, rounded down.  Chains are built within
    the hour first, so the busiest pair of zones is spread over as many tasks as
    it has hours, and then joined over the hours; a pair has no more of them than
    gaps fit into the period.  Rides without zones or pickup time don't count.
    """
    keys = ["PULocationID", "DOLocationID"]
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    known = distinct_rides(trips.where(F.col(PICKUP).isNotNull() & F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()))
    starts = known.select(*keys, hour_start(F.col(PICKUP)).alias("hour"), F.col(PICKUP).alias("first"), F.col(PICKUP).alias("last"))
    hourly = _chains(starts, keys, [*keys, "hour"], gap, F.count(F.lit(1)))
    chains = _chains(hourly, keys, keys, gap, F.sum("rides"))
    pairs = chains.groupBy(*keys).agg(
        F.sum("rides").alias("rides"), F.sum(F.floor(F.col("rides") / 2)).cast("long").alias("cabs_saved")
    )
    return pairs.withColumn("shared_part", 2 * F.col("cabs_saved") / F.col("rides"))


def peak_rides_per_day(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Most rides under way at once for each pickup borough and date, and when that is first reached.

    A ride is under way from its pickup up to its dropoff, without the latter; those that
    don't last are left out.  Pickups add one and dropoffs take one, summed by
    instant and then in order within each hour.  An hour leaves its balance and its peak,
    from which the rides under way at its start follow.  Dates on which
    nothing starts or ends have the rides of the night before.
    """
    lasting = distinct_rides(trips.where(F.col(DROPOFF) > F.col(PICKUP)))
    named = with_zone_names(lasting.select("PULocationID", PICKUP, DROPOFF), zones, fields=["Borough"], ends=[("PULocationID", "")])
    change = F.explode(F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("by")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("by"))))
    changes = named.select("Borough", change.alias("change")).groupBy("Borough", "change.at").agg(F.sum("change.by").alias("by"))

    hour = changes.withColumn("hour", hour_start(F.col("at")))
    hour = hour.withColumn("rides", F.sum("by").over(Window.partitionBy("Borough", "hour").orderBy("at")))
    highest = F.min_by(F.struct("rides", "at"), F.struct(-F.col("rides"), "at")).alias("highest")
    hour = hour.groupBy("Borough", "hour").agg(F.sum("by").alias("by"), F.min("at").alias("first"), highest)
    over = Window.partitionBy("Borough").orderBy("hour")
    hour = hour.withColumn("after", F.sum("by").over(over)).withColumn("before", F.col("after") - F.col("by"))

    rides = F.col("before") + F.col("highest.rides")
    day = hour.groupBy("Borough", calendar_date(F.col("hour")).alias("ride_date")).agg(
        F.min("first").alias("first"),
        F.min_by("before", "hour").alias("before"),
        F.max_by("after", "hour").alias("after"),
        F.min_by(F.struct(rides.alias("rides"), "highest.at"), F.struct(-rides, "highest.at")).alias("highest"),
    )
    midnight = F.col("ride_date").cast("timestamp_ntz")
    carried = (F.col("first") > midnight) & (F.col("before") >= F.col("highest.rides"))
    peak = F.when(carried, F.struct(F.col("before").alias("rides"), midnight.alias("at"))).otherwise(F.col("highest"))
    following = F.date_sub(F.lead("ride_date").over(Window.partitionBy("Borough").orderBy("ride_date")), 1)
    day = day.select("Borough", "ride_date", "after", peak.alias("peak"), following.alias("until"))
    quiet = day.where((F.col("after") > 0) & (F.col("until") > F.col("ride_date"))).select(
        "Borough", F.explode(F.sequence(F.date_add("ride_date", 1), "until")).alias("ride_date"), F.col("after").alias("peak_rides")
    )
    busy = day.where("peak.rides > 0").select("Borough", "ride_date", F.col("peak.rides").alias("peak_rides"), F.col("peak.at").alias("peak_at"))
    return busy.union(quiet.withColumn("peak_at", midnight))


def zone_cab_balance(trips: DataFrame) -> DataFrame:
    """Pickups, dropoffs and their balance by zone and hour, and the balance since midnight.

    One scan gives two events for each trip; an end without zone or time is left out.
    """
    end = lambda zone, at, picked: F.struct(F.col(zone).alias("LocationID"), hour_start(F.col(at)).alias("hour_start"), F.lit(picked).alias("picked"))
    ends = trips.select(F.explode(F.array(end("PULocationID", PICKUP, 1), end("DOLocationID", DROPOFF, 0))).alias("end")).select("end.*")
    hours = ends.where("LocationID is not null and hour_start is not null").groupBy("LocationID", "hour_start").agg(
        F.sum("picked").alias("pickups"), F.sum(1 - F.col("picked")).alias("dropoffs")
    )
    day = Window.partitionBy("LocationID", calendar_date(F.col("hour_start"))).orderBy("hour_start")
    return hours.withColumn("net", F.col("dropoffs") - F.col("pickups")).withColumn("net_since_midnight", F.sum("net").over(day))


def dashboard_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, tips and active zones by pickup month, borough, vendor and payment type, with every subtotal.

    ``level`` names the dimensions of a row, which tells a subtotal from a
    group of nulls.  Trips are read and grouped once, by zone; boroughs and
    all 16 levels come from that table.
    """
    dimensions = ["pickup_month", "Borough", "VendorID", "payment_type"]
    month = month_start(F.col(PICKUP)).alias("pickup_month")
    by_zone = trips.groupBy(month, "PULocationID", "VendorID", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips")
    )
    named = with_zone_names(by_zone, zones, fields=["Borough"], ends=[("PULocationID", "")])
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    cube = named.cube(*dimensions).agg(
        level.alias("level"),
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        F.sum("tips").alias("tips"),
        F.count_distinct("PULocationID").alias("active_zones"),
    )
    return cube.select("level", *dimensions, "trips", "revenue", "tips", "active_zones")
