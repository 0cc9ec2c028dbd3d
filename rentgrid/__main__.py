"""Run a standard report from the command line.

    python -m rentgrid --list
    python -m rentgrid summarized_rent_roll /data/leasing /reports/rent_roll [--format csv]

The report is computed with the standard dates of `rentgrid.jobs` over the
tables in the input folder and written to the output path (replacing it).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rentgrid import jobs
from rentgrid.session import build_session, configure_for_input
from rentgrid.sources.tables import load_tables

# These work on a whole folder and can't be restricted to a company or property.
WHOLE_FOLDER = {"stage_sources", "publish_staged_views", "validate_sources"}


def available_reports() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentgrid", description="Run a leasing report with Spark.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("input", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("output", nargs="?", help="where to write the report")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--company", type=int, help="only this company's properties")
    parser.add_argument("--entity", action="append", help="only this entity's properties (may be repeated)")
    parser.add_argument("--property", action="append", help="only properties of this name (may be repeated)")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available_reports()))
        return 0
    if not (args.report and args.input and args.output):
        parser.error("report, input and output are required")
    if args.report not in available_reports():
        parser.error(f"unknown report {args.report}; see --list")
    restricted = (args.company, args.entity, args.property) != (None, None, None)
    if restricted and args.report in WHOLE_FOLDER:
        parser.error(f"{args.report} works on a whole folder")
    spark = build_session(args.master, app_name=f"rentgrid-{args.report}")
    configure_for_input(spark, args.input)
    source = load_tables(spark, args.input).scoped(args.company, args.entity, args.property) if restricted else args.input
    df = getattr(jobs, args.report)(spark, source)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
