"""Attach zone names from the zone lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.attach import sized_for_join

ZONE_FIELDS = ("Borough", "Zone", "service_zone")


def with_zone_names(
    trips: DataFrame,
    zones: DataFrame,
    fields: Sequence[str] = ZONE_FIELDS,
    ends: Sequence[tuple[str, str]] = (("PULocationID", "PU_"), ("DOLocationID", "DO_")),
) -> DataFrame:
    """Add ``<prefix><field>`` for each trip end, copied as stored from the lookup.

    NULL or unknown ids give NULL names and keep the row.  The lookup is
    pinned once and broadcast only after its size is checked.
    """
    lookup = sized_for_join(zones.select("LocationID", *fields).where(F.col("LocationID").isNotNull()))
    out = trips
    for id_col, prefix in ends:
        side = lookup.select(
            F.col("LocationID").alias(f"_{prefix}id"),
            *[F.col(f).alias(prefix + f) for f in fields],
        )
        out = out.join(side, out[id_col] == side[f"_{prefix}id"], "left").drop(f"_{prefix}id")
    return out
