"""Attach group totals to every row with a size-checked join strategy.

A summary of trips is small when its keys are coarse (vendor per file) and
grows with the data when they are fine (zone and hour per file).  Before the
join the summary is materialised in the shared checkpoint folder, which cuts
its lineage and gives its exact row count.  Only a summary whose estimated
size is within the session's broadcast threshold is broadcast, so the large
trip side is never shuffled when the summary is small.

A larger summary is joined with a salted shuffle join.  The summary knows how
many trips each key covers, so hot keys (one vendor holding most of a huge
file) are found exactly: their trips are spread over several salt buckets and
their summary row is copied into each bucket.  Trips with a NULL key never
match and are spread by a hash instead of landing in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.session import checkpoint_root

_DEFAULT_BUDGET = 10 * 1024 * 1024

# Trips one task should take for a single key in a salted join.
ROWS_PER_TASK = 2_000_000

# Trips of one written folder that a task takes.
ROWS_PER_PART = 500_000

# Column of stored trips with the part of its folder that a trip belongs to.
PART = "_part"

_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def broadcast_budget(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; -1 disables broadcasting."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_DEFAULT_BUDGET)))
    raw = raw.strip().lower()
    digits = raw.rstrip("abcdefghijklmnopqrstuvwxyz")
    unit = raw[len(digits):] or "b"
    try:
        return int(float(digits) * _UNITS.get(unit, 1))
    except ValueError:
        return _DEFAULT_BUDGET


def row_width(schema: T.StructType) -> int:
    """A generous estimate of one row's size in a broadcast hash relation."""
    width = 16
    for f in schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            width += 96
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            width += 256
        else:
            width += 8
    return width


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(rows: int, schema: T.StructType, spark: SparkSession) -> bool:
    budget = broadcast_budget(spark)
    return budget >= 0 and rows * row_width(schema) <= budget


def sized_for_join(summary: DataFrame) -> DataFrame:
    """Pin a summary and mark it for broadcast only if its checked size fits."""
    pinned = pin(summary)
    rows = pinned.count()
    if fits_broadcast(rows, pinned.schema, pinned.sparkSession):
        return F.broadcast(pinned)
    return pinned


def non_null_keys(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _shuffle_partitions(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    except ValueError:
        return 200


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    key_rows: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Left-join ``right`` (one row per key, no NULL keys) onto ``left`` by shared ``keys``.

    ``key_rows`` gives the number of left rows per key (``keys..., _rows``);
    without it the counts are aggregated from ``left``.  A key with more than
    ``rows_per_task`` rows gets ``ceil(rows / rows_per_task)`` salt buckets:
    its left rows pick a bucket by a hash of the row and its right row is
    copied into every bucket.  Hot keys are at most ``total / rows_per_task``,
    so their table is small; it is broadcast if the session's threshold
    allows.  Left rows with a NULL key are spread over
    the shuffle partitions by the same hash.
    """
    keys = list(keys)
    spark = left.sparkSession
    rows_per_task = rows_per_task or ROWS_PER_TASK
    if key_rows is None:
        key_rows = left.where(non_null_keys(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    buckets = F.ceil(F.col("_rows") / F.lit(float(rows_per_task))).cast("int")
    hot = pin(key_rows.where(F.col("_rows") > rows_per_task).select(*keys, buckets.alias("_buckets")))
    n_hot = hot.count()
    hot_bytes = n_hot * row_width(hot.schema)
    hot_b = F.broadcast(hot) if hot_bytes <= broadcast_budget(spark) else hot
    with_buckets = lambda df: df.join(hot_b, keys, "left") if n_hot else df.withColumn("_buckets", F.lit(None).cast("int"))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    spread = _shuffle_partitions(spark)
    salted_left = (
        with_buckets(left)
        .withColumn(
            "_salt",
            F.when(~non_null_keys(keys), F.pmod(row_hash, F.lit(spread)) + 1)
            .when(F.col("_buckets").isNotNull(), F.pmod(row_hash, F.col("_buckets")))
            .otherwise(F.lit(0))
            .cast("long"),
        )
        .drop("_buckets")
    )
    salted_right = (
        with_buckets(right)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
        .withColumn("_salt", F.col("_salt").cast("long"))
        .drop("_buckets")
    )
    joined = salted_left.join(salted_right, keys + ["_salt"], "left").drop("_salt")
    return joined.select(*left.columns, *[c for c in right.columns if c not in keys])


def attach(df: DataFrame, summary: DataFrame, keys: Sequence[str] | dict[str, str]) -> DataFrame:
    """Left-join one summary row per key onto every row of ``df``.

    ``keys`` is a list of shared column names or a mapping from left to right
    names.  Rows with a NULL key keep NULL totals: keys compare with plain
    equality, never NULL-safe.  The row count of ``df`` never changes.
    """
    if isinstance(keys, dict):
        left_keys, right_keys = list(keys), list(keys.values())
    else:
        left_keys = right_keys = list(keys)
    pinned = pin(summary.where(non_null_keys(right_keys)))
    small = fits_broadcast(pinned.count(), pinned.schema, pinned.sparkSession)
    right = F.broadcast(pinned) if small else pinned
    if not isinstance(keys, dict):
        if small:
            return df.join(right, left_keys, "left")
        return salted_left_join(df, right, left_keys)
    if not small:
        # Join on the left names, then restore the right key columns (set only
        # where a summary row matched) so both strategies give the same output.
        marked = right.withColumn("_matched", F.lit(True))
        renamed = marked.withColumnsRenamed(dict(zip(right_keys, left_keys)))
        joined = salted_left_join(df, renamed, left_keys)
        restored = {rk: F.when(F.col("_matched"), F.col(lk)) for lk, rk in zip(left_keys, right_keys)}
        values = [c for c in right.columns if c not in right_keys]
        out = joined.withColumns(restored)
        return out.select(*df.columns, *[c for c in right.columns if c in right_keys or c in values])
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = df[lk] == right[rk]
        cond = term if cond is None else cond & term
    return df.join(right, cond, "left")


def attach_many(
    df: DataFrame, specs: Sequence[tuple[Sequence[str], dict[str, Column]]]
) -> DataFrame:
    """Attach several summaries of ``df`` itself, computed in one aggregation.

    Each spec is ``(keys, {name: aggregate})``.  The summaries share one scan
    and one shuffle through grouping sets; each is then size-checked and
    joined back by its keys.  Rows whose keys hold a NULL get NULL values.
    """
    if len(specs) == 1:
        keys, aggs = specs[0]
        summary = df.groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()])
        return attach(df, summary, list(keys))
    all_keys: list[str] = []
    for keys, _ in specs:
        for k in keys:
            if k not in all_keys:
                all_keys.append(k)
    agg_exprs = []
    for _, aggs in specs:
        agg_exprs += [a.alias(n) for n, a in aggs.items()]
    gid = F.grouping_id(*[F.col(k) for k in all_keys]).alias("_gid")
    rows = F.count(F.lit(1)).alias("_rows")
    fused = df.groupingSets([list(k) for k, _ in specs], *all_keys).agg(*agg_exprs, rows, gid)
    pinned = pin(fused)
    sizes = {r["_gid"]: r["count"] for r in pinned.groupBy("_gid").count().collect()}
    spark = df.sparkSession
    out = df
    for keys, aggs in specs:
        bit_id = 0
        for i, k in enumerate(all_keys):
            if k not in keys:
                bit_id |= 1 << (len(all_keys) - 1 - i)
        part = pinned.where((F.col("_gid") == bit_id) & non_null_keys(keys))
        values = part.select(*keys, *aggs.keys())
        if fits_broadcast(sizes.get(bit_id, 0), values.schema, spark):
            out = out.join(F.broadcast(values), list(keys), "left")
        else:
            out = salted_left_join(out, values, keys, key_rows=part.select(*keys, "_rows"))
    return out


class Parts(NamedTuple):
    """How rows are dealt to tasks that write them by the values of a column."""

    #: Part of a row, the same for all rows with one value and one key.
    part: Column
    #: Tasks that keep parts apart well.
    tasks: int
    #: Whether no key has more rows of one value than a task should take.
    by_key: bool


def parts_for(df: DataFrame, lay_out: str, key: str) -> Parts:
    """Parts of about ``ROWS_PER_PART`` rows for each value of ``lay_out``.

    Rows with one ``key`` share a part, and so do equal rows; those without a key are spread.  If a key
    has too many rows for that, all rows are spread.
    """
    keys = df.groupBy(lay_out, key).agg(F.count(F.lit(1)).alias("n"))
    values = keys.groupBy(lay_out).agg(F.sum("n").alias("n"), F.max(F.when(F.col(key).isNotNull(), F.col("n"))).alias("hot"))
    most, hot, rows = values.agg(F.max("n"), F.max("hot"), F.sum("n")).first()
    by_key = (hot or 0) <= ROWS_PER_TASK
    parts = math.ceil((most or 1) / ROWS_PER_PART)
    spread = F.xxhash64(*df.columns)
    if by_key:
        spread = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(spread)
    part = F.pmod(spread, F.lit(parts)) if parts > 1 else F.lit(0)
    tasks = max(_shuffle_partitions(df.sparkSession), math.ceil(2 * (rows or 0) / ROWS_PER_PART))
    return Parts(F.xxhash64(lay_out, part), tasks, by_key)


def attach_laid_out(
    df: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    coarse: tuple[Sequence[str], dict[str, Column]],
    fine: tuple[Sequence[str], dict[str, Column]],
    lay_out: str,
    key: str,
) -> DataFrame:
    """Attach two summaries of ``derive(df)`` to rows that will be written by the column ``lay_out``.

    The result is that of :func:`attach_many`, with few tasks holding each value of ``lay_out``.
    Rows are shuffled once, before columns are added, or not at all if they were stored with their
    ``PART``.  The coarse summary is broadcast; the fine one, whose groups lie within one
    value of ``lay_out`` and one ``key``, is taken within the tasks.  Should the first be too large or
    a key have too many rows, both are joined and rows are shuffled again for writing.
    """
    stored = PART in df.columns
    parts = None if stored else parts_for(df, lay_out, key)
    keys, aggs = coarse
    totals = derive(df).where(non_null_keys(keys)).groupBy(*keys).agg(*[a.alias(n) for n, a in aggs.items()])
    totals = pin(totals)
    small = fits_broadcast(totals.count(), totals.schema, df.sparkSession)
    if not small or not (stored or parts.by_key):
        df = df.drop(PART)
        parts = parts or parts_for(df, lay_out, key)
        dealt = df.withColumn(PART, parts.part)
        return attach_many(derive(dealt), [coarse, fine]).repartition(lay_out, PART).drop(PART)
    dealt = df if stored else df.withColumn(PART, parts.part).repartition(lay_out, PART)
    fine_keys, fine_aggs = fine
    group = Window.partitionBy(lay_out, PART, *[k for k in fine_keys if k != lay_out])
    known = non_null_keys(fine_keys)
    out = derive(dealt).withColumns({name: F.when(known, value.over(group)) for name, value in fine_aggs.items()})
    return out.drop(PART).join(F.broadcast(totals), list(keys), "left")
