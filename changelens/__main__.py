"""Run a named report from the command line.

    python -m changelens list
    python -m changelens run REPORT DATA_DIR OUTPUT [--format parquet] [--show N]

``DATA_DIR`` holds the feed's tables (``change_records.parquet`` and the
others); the report is written to ``OUTPUT`` in the given format.
"""

from __future__ import annotations

import argparse
import sys

from changelens.reports import REPORTS
from changelens.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write it")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=0, help="also print this many rows")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    from pyspark.sql import SparkSession

    spark = configure(SparkSession.builder.appName(f"changelens-{args.report}").getOrCreate())
    df = REPORTS[args.report](spark, args.data_dir)
    df.write.mode("errorifexists").format(args.format).save(args.output)
    if args.show:
        spark.read.format(args.format).load(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
