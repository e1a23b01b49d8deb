"""Run one named job: ``python -m shelfwise JOB FOLDER [--show N] [--out PATH]``.

FOLDER holds the tables, or for the ``folder_`` jobs the delivered stock
files. Without ``--out`` the first rows are printed; with it the result is
written to PATH, which must not exist: sales reports of folders as CSV,
everything else as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfwise.plans.catalog import JOBS
from shelfwise.plans.common import fresh_folder
from shelfwise.plans.folder_jobs import folder_sales_report, folder_trend_rates
from shelfwise.sources.files import SNAPSHOT_FIELDS, SnapshotLayout

FOLDER_JOBS = ["folder_sales_report", "folder_trend_rates"]


def layout_of(args: argparse.Namespace) -> SnapshotLayout:
    named = dict(pair.split("=", 1) for pair in args.field)
    return SnapshotLayout(tuple(args.levels.split(",")), args.separator, named or SNAPSHOT_FIELDS, strict=bool(named))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__)
    parser.add_argument("job", choices=sorted([*JOBS, *FOLDER_JOBS]))
    parser.add_argument("folder", help="folder holding <table>.parquet, or the folders of stock files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result here instead of printing")
    parser.add_argument("--levels", default="location_code", help="stock files: folder levels, outermost first")
    parser.add_argument("--separator", default="|", help="stock files: text between two fields")
    parser.add_argument(
        "--field", action="append", default=[], metavar="HEADER=FIELD", help="stock files: column that holds a field"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfwise {args.job}").getOrCreate()
    if args.job == "folder_sales_report":
        out = args.out or fresh_folder(spark, args.job)
        folder_sales_report(spark, args.folder, out, layout_of(args)).show(args.show, truncate=False)
        return
    if args.job == "folder_trend_rates":
        result = folder_trend_rates(spark, args.folder, layout_of(args))
    else:
        result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
