"""Command line for scheduled runs.

    python -m ledgerloom run-day   --root R --lake L --state S --date 2030-01-30
    python -m ledgerloom run-folders --root R --landing F --codes C --lake L --state S
    python -m ledgerloom backfill  --root R --table activity --start 2030-01-01 --end 2030-01-28
    python -m ledgerloom validate  --root R --quarantine Q
    python -m ledgerloom compact   --root R --state S

The session's master, resources and shared ``spark.checkpoint.dir`` come
from the environment (``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).
Results are printed as a small table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans import backfill, daily, landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    sub = parser.add_subparsers(dest="command", required=True)

    day = sub.add_parser("run-day", help="land one date's feeds and merge them into the state tables")
    day.add_argument("--root", required=True, help="folder holding the code and starting state tables")
    day.add_argument("--lake", required=True, help="lake folder for landed feed days")
    day.add_argument("--state", required=True, help="folder of the three state tables")
    day.add_argument("--date", required=True, help="run date, yyyy-MM-dd")
    day.add_argument("--compact-after", type=int, default=30)

    files = sub.add_parser("run-folders", help="run every date whose feed folder has not been merged yet")
    files.add_argument("--root", required=True, help="folder holding the lake and starting state tables")
    files.add_argument("--landing", required=True, help="folder of <feed>/<date>/ text files")
    files.add_argument("--codes", required=True, help="folder of the code tables as text files")
    files.add_argument("--lake", required=True)
    files.add_argument("--state", required=True)

    fill = sub.add_parser("backfill", help="state after every day of a range, written as a table")
    fill.add_argument("--root", required=True)
    fill.add_argument("--table", required=True, choices=["demographic", "activity", "promotion"])
    fill.add_argument("--start", required=True)
    fill.add_argument("--end", required=True)

    check = sub.add_parser("validate", help="classify landing lines and quarantine bad ones")
    check.add_argument("--root", required=True)
    check.add_argument("--quarantine", required=True, help="new folder for the verdicts")

    squash = sub.add_parser("compact", help="fold each state table's change sets into a new base")
    squash.add_argument("--root", required=True)
    squash.add_argument("--state", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerloom {args.command}").getOrCreate()
    if args.command == "run-day":
        out = landing.run_day(spark, args.root, args.date, lake_root=args.lake, state_root=args.state,
                              compact_after=args.compact_after)
    elif args.command == "run-folders":
        out = landing.run_feed_folders(spark, args.root, args.landing, args.codes, args.lake, args.state)
    elif args.command == "backfill":
        out = getattr(backfill, f"{args.table}_backfill")(spark, args.root, args.start, args.end)
        out = out.groupBy().count()
    elif args.command == "compact":
        rows = []
        for name in ("demographic", "activity", "promotion"):
            store = getattr(daily, f"{name}_store")(spark, args.root, f"{args.state}/{name}")
            pending = store.pending_change_sets()
            if pending:
                store.compact()
            rows.append((name, pending))
        out = spark.createDataFrame(rows, "table_name string, change_sets_folded int")
    else:
        out = landing.validate_landing_lines(spark, args.root, quarantine=args.quarantine).groupBy(
            "feed", "verdict").count()
    out.show(truncate=False)


if __name__ == "__main__":
    main()
