"""Session helpers: shared checkpoint and scratch locations.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only when a session has none (for example a
bare local session) do we pick one under the SQL warehouse, which on a cluster
is shared storage as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cabflow/{label}-{uuid.uuid4().hex}"


@contextmanager
def stored(df: DataFrame, label: str, by: str | None = None) -> Iterator[DataFrame]:
    """``df`` written to the shared checkpoint folder and read back; its folder goes with the block.

    With a column ``by``, rows are laid out by its values, and a filter on it opens no others.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    if by:
        df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    else:
        df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path).select(*df.columns)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
