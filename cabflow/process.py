"""Run the hourly or the vendor job on landed trip files.

    python -m cabflow.process hourly s3a://bucket s3a://bucket/data/processed s3a://bucket/data/rejects \\
        s3a://bucket/data/ingest/yellow_tripdata_2024-03.parquet

Each file's rows replace those it left in the processed folder before.  Files
that can't be read are listed in a new folder under the rejects folder.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import SparkSession

from cabflow.operators.enrich import enrich_hourly, enrich_vendor
from cabflow.plans.publish import process_landed_files

JOBS = {"hourly": enrich_hourly, "vendor": enrich_vendor}


def main(argv: list[str] | None = None) -> int:
    """Process the files; returns how many were rejected."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("bucket_root", help="a file's key is its path below this folder")
    parser.add_argument("processed", help="folder of this job's output, partitioned by landed file")
    parser.add_argument("rejects", help="folder for the lists of rejected files")
    parser.add_argument("paths", nargs="+", help="landed Parquet files")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cabflow {args.job} job").getOrCreate()
    rejects = f"{args.rejects.rstrip('/')}/run={uuid.uuid4().hex}"
    return process_landed_files(spark, args.paths, args.bucket_root, args.processed, rejects, job=JOBS[args.job])


if __name__ == "__main__":
    print(f"{main()} files rejected")
