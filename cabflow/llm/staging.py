"""Intermediate tables and folds shared by the corpus operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cabflow.session import scratch_dir


#: Folders of the tables that this process has staged.
_folders: WeakKeyDictionary[DataFrame, JavaObject] = WeakKeyDictionary()


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result has no lineage, so a lost executor costs one re-read.  The
    folder goes when the session's JVM ends, or with :func:`discard`.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders of staged tables that no later step reads."""
    for table in tables:
        folder = _folders.pop(table)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have, ``name`` if possible."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds`` (0 without an id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % folds


def schema_with(df: DataFrame, **added: str) -> StructType:
    """Schema of ``df`` with more columns, given by name and type."""
    out = StructType(list(df.schema.fields))
    for name, kind in added.items():
        out = out.add(name, DataType.fromDDL(kind))
    return out


def with_columns(batch: pa.RecordBatch, **added: pa.Array) -> pa.RecordBatch:
    """The batch with more columns."""
    return pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])
