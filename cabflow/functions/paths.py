"""Object keys and landed file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed trip files are named 'yellow_tripdata_YYYY-MM...'; the month follows
# this prefix.
TRIP_FILE_MONTH_PATTERN = r"yellow_tripdata_([0-9]{4}-[0-9]{2})"


def decode_object_key(key: Column) -> Column:
    """URL-decode an object key from a notification: '+' is a blank, %XX a UTF-8 byte.

    A malformed escape gives NULL instead of failing.
    """
    return F.try_url_decode(key)


def file_name(path: Column) -> Column:
    """The part of a path after its last '/', kept as is."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_month(path: Column) -> Column:
    """First day of the month a trip file is named for, NULL if it names none (or an impossible one)."""
    ym = F.regexp_extract(path, TRIP_FILE_MONTH_PATTERN, 1)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def bucket_of(uri: Column) -> Column:
    """The bucket (authority) of an object URI such as ``s3a://bucket/key``, NULL for plain paths."""
    host = F.regexp_extract(uri, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]+)/", 1)
    return F.when(host != "", host)


def object_key(path: str, root: str) -> str:
    """The key of ``path`` relative to the bucket or folder ``root``.

    Schemes are ignored and authorities (buckets) must agree when both give
    one, so ``file:/land/a`` and ``/land/a`` agree, and
    ``s3a://bucket/data/x`` under ``s3a://bucket`` is ``data/x``.  A path
    outside ``root`` is returned unchanged.
    """

    def split(p: str) -> tuple[str, str]:
        if "://" in p:
            authority, _, rest = p.split("://", 1)[1].partition("/")
            return authority, "/" + rest
        if p.startswith("file:"):
            p = p[len("file:"):]
        return "", "/" + p.lstrip("/")

    (pa, pp), (ra, rp) = split(path), split(root)
    if pa and ra and pa != ra:
        return path
    rp = rp.rstrip("/")
    if pp.startswith(rp + "/"):
        return pp[len(rp) + 1:]
    return path
