"""Command line: run the daily refresh, or any job of (spark, data_dir), from a shell.

    python -m ledgerlake refresh LANDING TABLES [--day 2024-04-30 ...] [--incremental] [--replace 2024-04-29 ...]
    python -m ledgerlake run plans.activity.rolling_7day_turnover DATA_DIR OUTPUT

``run`` imports the named function from the ledgerlake package, runs it on the
feed tables in DATA_DIR and writes the result as Parquet to OUTPUT, which must
not exist yet. The session takes the cluster's Spark configuration (spark-defaults or
``--conf`` of the launcher); ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import importlib
from datetime import date

from pyspark.sql import SparkSession


def _job(dotted: str):
    module, _, name = dotted.rpartition(".")
    return getattr(importlib.import_module(f"ledgerlake.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="landing files to staging, history, silver, reports")
    refresh.add_argument("landing")
    refresh.add_argument("tables")
    refresh.add_argument("--day", action="append", type=date.fromisoformat, default=None)
    refresh.add_argument("--incremental", action="store_true")
    refresh.add_argument(
        "--replace", action="append", type=date.fromisoformat, default=[], help="loaded day whose files were corrected"
    )
    run = sub.add_parser("run", help="run one job of (spark, data_dir) and write its result")
    run.add_argument("job", help="module path below ledgerlake, e.g. plans.reports.customer_account_360")
    run.add_argument("data_dir")
    run.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerlake-{args.command}").getOrCreate()
    if args.command == "refresh":
        from ledgerlake.plans.batch import refresh_reports

        refresh_reports(spark, args.landing, args.tables, args.day, args.incremental, args.replace)
    else:
        _job(args.job)(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
