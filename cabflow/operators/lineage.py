"""Trace every trip to the object it was landed in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.paths import bucket_of, file_name


def with_lineage(df: DataFrame, path_col: str = "source_file", bucket: str | None = None) -> DataFrame:
    """Add ``bucket`` and ``file_name`` (the part of the path after its last '/').

    ``bucket`` is a constant when the path is a key inside a known bucket;
    otherwise it is read from the path's URI (``s3a://bucket/...``).  Names
    are kept as they are, blanks and parentheses included.
    """
    path = F.col(path_col)
    b = F.lit(bucket) if bucket is not None else bucket_of(path)
    return df.withColumns({"bucket": b, "file_name": file_name(path)})


def with_landed_path(df: DataFrame, name: str = "landed_path") -> DataFrame:
    """Add the path of the file each row was read from (decoded), for frames read from files."""
    raw = F.col("_metadata.file_path")
    return df.withColumn(name, F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))))
