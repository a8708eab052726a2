"""Command line: run the medallion refresh or any job of (spark, folder of tables).

    python -m vitrine medallion --drop /raw/feed_drop --warehouse /shared/wh \\
        --catalog spark_catalog --schema retail
    python -m vitrine run vitrine.plans.scans:scan_kpis --tables /data/tables \\
        --output /shared/out/scan_kpis

Under spark-submit the cluster's session (and its spark.checkpoint.dir) is used;
run locally, ``--local N`` starts a local session with N cores.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

from pyspark.sql import SparkSession


def _session(local_cores: int | None, shared: str | None) -> SparkSession:
    if local_cores:
        from vitrine.session import local_session
        return local_session(cores=local_cores, checkpoint_dir=shared)
    spark = SparkSession.builder.appName("vitrine").getOrCreate()
    if shared and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared)
    return spark


def _job(path: str):
    module, _, name = path.partition(":")
    if not module.startswith("vitrine.") or not name:
        raise SystemExit("job must look like vitrine.plans.<module>:<function>")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="vitrine")
    parser.add_argument("--local", type=int, help="start a local session with this many cores")
    parser.add_argument("--shared", help="shared folder when the session names none")
    sub = parser.add_subparsers(dest="command", required=True)

    med = sub.add_parser("medallion", help="bronze (if absent) -> silver -> gold")
    med.add_argument("--drop", required=True, help="raw feed CSV drop folder")
    med.add_argument("--warehouse", required=True, help="root folder of the tables")
    med.add_argument("--catalog", default="spark_catalog")
    med.add_argument("--schema", required=True)

    run = sub.add_parser("run", help="run one job and write its rows as parquet")
    run.add_argument("job", help="vitrine.plans.<module>:<function>")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="parquet folder for the result (shown when absent)")

    args = parser.parse_args(argv)
    spark = _session(args.local, args.shared)
    if args.command == "medallion":
        from vitrine.plans.medallion import refresh_medallion
        refresh_medallion(spark, args.drop, args.warehouse, args.catalog, args.schema).show(50, False)
    else:
        result = _job(args.job)(spark, os.path.abspath(args.tables))
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(50, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
