"""Command line: run the daily proximity job, a backfill, or any named query.

    spark-submit nearfield/plans/cli.py daily --input-path IN --output-path OUT [--run-date D]
    spark-submit nearfield/plans/cli.py backfill --input-path IN --output-path OUT --start D --end D
    spark-submit nearfield/plans/cli.py query NAME --input-path IN --output-path OUT

(with the package on the Python path; ``python -m nearfield.plans.cli`` works
the same way in a local session).

``IN`` holds the raw tables (``geo_records``, ``label_records``, ...).
``daily`` writes profiles, the pair table and the summary under ``OUT``,
partitioned by week and run date; ``query`` writes the named query's rows
to ``OUT/NAME`` as Parquet. The run date defaults to today in UTC.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from nearfield.plans import catalog, jobs
from nearfield.sources import tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="nearfield")
    sub = p.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="profile, clean, pair and publish one run date")
    back = sub.add_parser("backfill", help="recompute every day of a date range")
    query = sub.add_parser("query", help="run a named query and write its rows")
    query.add_argument("name")
    for sp in (daily, back, query):
        sp.add_argument("--input-path", required=True)
        sp.add_argument("--output-path", required=True)
    daily.add_argument("--run-date", default=dt.datetime.now(dt.timezone.utc).date().isoformat())
    daily.add_argument("--radius", type=float, default=50.0)
    back.add_argument("--start", required=True)
    back.add_argument("--end", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"nearfield-{args.command}").getOrCreate()
    geo = tables.read_geo(spark, args.input_path)
    labels = tables.read_labels(spark, args.input_path)
    if args.command == "daily":
        jobs.proximity_job(geo, labels, args.run_date, args.output_path, args.radius)
    elif args.command == "backfill":
        jobs.backfill_job(geo, labels, args.start, args.end, args.output_path)
    else:
        fn = getattr(catalog, args.name, None)
        if fn is None or args.name.startswith("_"):
            raise SystemExit(f"unknown query: {args.name}")
        fn(spark, args.input_path).write.mode("overwrite").parquet(f"{args.output_path}/{args.name}")


if __name__ == "__main__":
    main()
