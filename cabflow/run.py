"""Run one query and write its result as Parquet.

    python -m cabflow.run plans.trips.enrich_hourly /data/landing_tables /data/out/enriched
    spark-submit --py-files cabflow.zip -m cabflow.run plans.reports.monthly_kpis IN OUT

The first argument is the dotted path of a query function inside cabflow;
each query takes ``(spark, data_dir)`` and returns a DataFrame.  The session
comes from the environment (``spark-submit`` settings or local defaults).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, attr = name.rpartition(".")
    if not module:
        raise ValueError(f"expected module.function, got {name!r}")
    return getattr(importlib.import_module(f"cabflow.{module}"), attr)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", help="dotted path inside cabflow, e.g. plans.trips.enrich_hourly")
    parser.add_argument("data_dir", help="folder holding the landed tables as Parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cabflow {args.query}").getOrCreate()
    resolve(args.query)(spark, args.data_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
