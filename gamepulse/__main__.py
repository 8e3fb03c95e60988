"""Command line for scheduled runs (``spark-submit -m gamepulse ...`` or ``python -m gamepulse``).

    python -m gamepulse daily    --tables /lake --serving /serving [--day 2024-01-15]
    python -m gamepulse report   --tables /lake --serving /serving --name ad_os_daily [--day ...]
    python -m gamepulse backfill --tables /lake --serving /serving --name mode_rake_daily --first 2024-01-10 --last 2024-01-23

``--game-database card=/lake/card`` (once for each game) takes that game's players
and game logs from its own folder instead of the shared tables.

Without ``--day`` the day is the UTC day one hour before the run, so an hourly
schedule keeps today current and the first run after midnight closes yesterday.
Every command upserts, so a stopped run is simply started again.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from gamepulse.plans import publishing
from gamepulse.plans.games import all_games
from gamepulse.sources.tables import Tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gamepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "report", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--tables", help="folder of <table>.parquet inputs; omit to use the catalog")
        p.add_argument("--database", help="catalog database when --tables is omitted")
        p.add_argument("--game-database", action="append", default=[], metavar="GAME=FOLDER")
        p.add_argument("--serving", required=True, help="folder of the serving tables")
        if name != "backfill":
            p.add_argument("--day", help="yyyy-MM-dd; default: the UTC day one hour ago")
        if name != "daily":
            p.add_argument("--name", required=True, choices=sorted(publishing.BY_NAME))
        if name == "backfill":
            p.add_argument("--first", required=True)
            p.add_argument("--last", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"gamepulse-{args.command}").getOrCreate()
    t = Tables(spark, args.tables, database=args.database)
    if args.game_database:
        folders = dict(pair.split("=", 1) for pair in args.game_database)
        t = all_games(t, {game: Tables(spark, folder) for game, folder in folders.items()})
    if args.command == "daily":
        publishing.daily_reports_run(t, args.serving, args.day).show(truncate=False)
    elif args.command == "report":
        n, repeated = publishing.publish_report(t, args.serving, args.name, args.day)
        print(f"{args.name}: {n} rows")
        if repeated is not None and not repeated.isEmpty():
            print(f"{args.name}: rows repeating a serving key were set aside")
    else:
        publishing.backfill(t, args.serving, args.name, args.first, args.last)
    return 0


if __name__ == "__main__":
    sys.exit(main())
