"""Read landed trip files of either layout into one canonical schema.

Files of the older layout store some columns with other types (int zone ids,
text passenger counts, float surcharges) and spell ``Airport_fee`` with a
capital.  Columns are matched case-insensitively and converted with
:func:`cabflow.functions.to_canonical`, so a malformed value becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.numeric import is_unconvertible, to_canonical
from cabflow.schema import DRIFTING_COLUMNS, TRIP_COLUMN_NAMES, TRIP_COLUMNS
from cabflow.sources.tables import read_table

TRIP_TABLES = ("trip_records", "trip_records_legacy")

# Grouping keys and measures of the per-file totals, which would be wrong without them.
REQUIRED_COLUMNS = ("PULocationID", "trip_distance", "total_amount")


def _by_lower_name(df: DataFrame) -> dict[str, str]:
    return {f.name.lower(): f.name for f in df.schema.fields}


def canonical_trips(df: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Project a landed trip frame of any layout onto the canonical schema.

    Missing canonical columns become typed NULLs; the four drifting columns
    become double; ids become bigint.  With ``keep_extra`` other columns are
    kept after the canonical ones.
    """
    actual = _by_lower_name(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    used = set()
    for name, target in TRIP_COLUMNS:
        src = actual.get(name.lower())
        if src is None:
            exprs.append(F.lit(None).cast(target).alias(name))
            continue
        used.add(src)
        exprs.append(to_canonical(F.col(f"`{src}`"), types[src], target).alias(name))
    if keep_extra:
        exprs += [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in used]
    return df.select(*exprs)


def load_trip_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = TRIP_TABLES
) -> DataFrame:
    """All trip rows of the given tables under ``data_dir``, in canonical form.

    Repeated rows are kept; each row's landed file is ``source_file``.
    """
    frames = [canonical_trips(read_table(spark, data_dir, t)) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class LandedFiles(NamedTuple):
    """Trips read from landed files, the files that could not be read, and raw values that failed conversion."""

    trips: DataFrame | None
    rejects: list[tuple[str, str]]
    failures: DataFrame | None


def _data_files(spark: SparkSession, path: str) -> dict[str, JavaObject]:
    """The files of ``path``, a Parquet file or folder, by their names in ``_metadata.file_path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    found = {}
    while files.hasNext():
        file = files.next().getPath()
        if file.getName() == root.getName() or not file.getName().startswith(("_", ".")):
            found[hadoop_path(file.toUri().toString()).toString()] = file
    return found


def _layout(spark: SparkSession, file: JavaObject) -> str:
    """Columns and types of a Parquet file, from its footer alone."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(file, spark._jsc.hadoopConfiguration()))
    try:
        footer = reader.getFileMetaData()
        return f"{footer.getSchema()} {footer.getKeyValueMetaData().get('org.apache.spark.sql.parquet.row.metadata')}"
    finally:
        reader.close()


def read_trip_files(
    spark: SparkSession, paths: Iterable[str], source_names: dict[str, str] | None = None, landed_file: str | None = None
) -> LandedFiles:
    """Read landed trip files whose layouts may differ.

    Files are grouped by the layout in their footers; each group is read in one scan,
    made canonical and the groups are unioned, so Spark never has to merge
    incompatible Parquet types and the plan grows with the layouts, not the files.
    ``source_file`` is taken from the file's own column when present, else from
    ``source_names`` (path to key) or the path itself.

    Returns the trips (None when nothing was readable), ``(path, reason)``
    for files that could not be read, and the raw values of drifting columns
    that failed conversion (``source_file, column_name, raw_value``).

    ``landed_file`` names a further column of trips and failures, the key of
    the file that a row was read from.  Damaged data behind a whole footer then ends its
    file early instead of failing the scan; :func:`damaged_files` finds such files.
    """
    names = source_names or {}
    groups: dict[str, dict[str, list[str]]] = {}
    schemas: dict[str, T.StructType] = {}
    rejects: list[tuple[str, str]] = []
    for path in dict.fromkeys(paths):
        try:
            parts = _data_files(spark, path)
            layout = _layout(spark, next(iter(parts.values())))
            if layout not in schemas:
                schemas[layout] = spark.read.parquet(path).schema
        except Exception as exc:  # unreadable or not Parquet: report, go on
            rejects.append((path, f"unreadable: {type(exc).__name__}"))
            continue
        found = {f.name.lower() for f in schemas[layout].fields}
        if not {"vendorid", "tpep_pickup_datetime"} <= found:
            rejects.append((path, "not a trip file"))
            continue
        missing = [c for c in REQUIRED_COLUMNS if c.lower() not in found]
        if missing:
            rejects.append((path, f"missing column: {', '.join(missing)}"))
            continue
        groups.setdefault(layout, {})[path] = list(parts)
    frames = []
    failures = []
    for layout, files in groups.items():
        raw = spark.read.option("ignoreCorruptFiles", landed_file is not None).schema(schemas[layout]).parquet(*files)
        key = landed_file or "source_file"
        if landed_file or "source_file" not in {c.lower() for c in raw.columns}:
            keys = [(part, names.get(path, path)) for path, parts in files.items() for part in parts]
            keys = F.broadcast(spark.createDataFrame(keys, f"_part string, `{key}` string"))
            raw = raw.select("*", F.col("_metadata.file_path").alias("_part")).join(keys, "_part", "left").drop("_part")
        if "source_file" not in {c.lower() for c in raw.columns}:
            raw = raw.withColumn("source_file", F.col(key))
        trips, failed = canonical_trips(raw, keep_extra=True), conversion_failures(raw, [landed_file] if landed_file else [])
        frames.append(trips.select(*TRIP_COLUMN_NAMES, *([landed_file] if landed_file else [])))
        failures.append(failed)
    if not frames:
        return LandedFiles(None, rejects, None)
    return LandedFiles(reduce(DataFrame.unionByName, frames), rejects, reduce(DataFrame.unionByName, failures))


def damaged_files(spark: SparkSession, rows: dict[str, int], paths: dict[str, str]) -> list[str]:
    """Keys of files of which fewer rows were read than their footers count.

    ``rows`` has the rows read by key and ``paths`` the keys of all files by path.
    """
    if not paths:
        return []
    keys = {part: key for path, key in paths.items() for part in _data_files(spark, path)}
    # No column is read, so Spark takes the counts from the footers, whatever the layouts.
    files = spark.read.schema("VendorID bigint").parquet(*paths).groupBy("_metadata.file_path").count().collect()
    footers: Counter[str] = Counter()
    for part, count in files:
        footers[keys[part]] += count
    return [key for key, count in footers.items() if rows.get(key, 0) < count]


def conversion_failures(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per raw trip row and drifting column whose value failed conversion.

    Columns: source_file, column_name, raw_value (the stored value as text) and those of ``keep``.
    """
    actual = _by_lower_name(raw)
    types = {f.name: f.dataType for f in raw.schema.fields}
    entries = []
    for name in DRIFTING_COLUMNS:
        src = actual.get(name.lower())
        if src is None:
            continue
        c = F.col(f"`{src}`")
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                c.cast("string").alias("raw_value"),
                is_unconvertible(c, types[src]).alias("failed"),
            )
        )
    if not entries:
        return raw.where("false").select(
            F.col(f"`{actual['source_file']}`").alias("source_file"),
            F.lit("").alias("column_name"),
            F.lit("").alias("raw_value"),
            *keep,
        )
    exploded = raw.select(
        F.col(f"`{actual['source_file']}`").alias("source_file"),
        F.explode(F.array(*entries)).alias("e"),
        *keep,
    )
    return exploded.where("e.failed").select("source_file", "e.column_name", "e.raw_value", *keep)
