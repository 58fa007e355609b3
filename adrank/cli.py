"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m adrank``.

    python -m adrank daily-run --tables T --history H --stage S --run-date 2024-05-16
    python -m adrank backfill  --tables T --history H --first 2024-05-01 --last 2024-05-31 \\
                               --days-per-commit 7 --resume
    python -m adrank export-report --tables T --report visits --out PATH
    python -m adrank ingest --log ads_views --source INCOMING --out I/ads_views --checkpoint C
    python -m adrank daily-run --tables T --ingested I --history H --stage S --run-date 2024-05-16
    python -m adrank daily-run --csv --rename ads_views.date=dates --tables T ...
    python -m adrank lookup --tables T --history H --model top_ctr_df --advertiser ID --as-of 2024-05-16
    python -m adrank stats --history H --as-of 2024-05-16 --out PATH

``--history`` is the long-lived history store (created on first use);
``--stage`` keeps the daily staged datasets.  Without ``--master`` the
session uses what ``spark-submit`` configured, or ``local[*]`` when run
directly.
"""

from __future__ import annotations

import argparse
import posixpath
import sys

from pyspark import SparkConf
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import as_date
from adrank.operators import reports, serving, stats
from adrank.operators.active import ActiveAdvertisers
from adrank.plans import publishing
from adrank.session import build_session
from adrank.sources import csvfiles
from adrank.sources.history import RankingHistory
from adrank.sources.logs import CsvLogs, IngestedLogs, LogTables
from adrank.streaming import jobs as streams
from adrank.streaming.sources import log_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adrank")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-run", help="filter, rank and publish the day before --run-date")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--history", required=True)
    daily.add_argument("--stage", required=True)
    daily.add_argument("--run-date", required=True)
    daily.add_argument("--mode", choices=["append", "replace"], default="append")
    daily.add_argument("--ingested", default=None,
                       help="folder with product_views/ and ads_views/ written by 'ingest'")
    daily.add_argument("--csv", action="store_true", help="the tables folder holds headed <table>.csv files")
    daily.add_argument("--rename", action="append", default=[], metavar="TABLE.COLUMN=NAME",
                       help="a CSV column's name in the file, where it differs")
    daily.add_argument("--line-breaks", action="store_true",
                       help="CSV values may hold line breaks; each file is then read by one task")
    look = sub.add_parser("lookup", help="print an advertiser's published recommendations as JSON lines")
    look.add_argument("--tables", required=True)
    look.add_argument("--history", required=True)
    look.add_argument("--model", required=True)
    look.add_argument("--advertiser", required=True)
    look.add_argument("--as-of", required=True)
    look.add_argument("--days", type=int, default=None, help="all rankings of so many past days, not yesterday's")
    stat = sub.add_parser("stats", help="write the statistics of the published history as JSON lines")
    stat.add_argument("--history", required=True)
    stat.add_argument("--as-of", required=True)
    stat.add_argument("--out", required=True)
    ing = sub.add_parser("ingest", help="append newly arrived raw log files to a typed, day-partitioned table")
    ing.add_argument("--log", choices=["product_views", "ads_views"], required=True)
    ing.add_argument("--source", required=True, help="folder the raw Parquet files arrive in")
    ing.add_argument("--out", required=True)
    ing.add_argument("--checkpoint", required=True,
                     help="the stream's checkpoint; keep one per --out and reuse it on every run")
    back = sub.add_parser("backfill", help="rank and publish every day of a range")
    back.add_argument("--tables", required=True)
    back.add_argument("--history", required=True)
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    back.add_argument("--days-per-commit", type=int, default=None)
    back.add_argument("--run", default=None, help="name recorded with the published days")
    back.add_argument("--resume", action="store_true")
    rep = sub.add_parser("export-report", help="write a daily report as sorted CSV")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--report", choices=["visits", "ctr"], required=True)
    rep.add_argument("--out", required=True)
    return p


def _renamed(pairs: list[str]) -> dict[str, dict[str, str]]:
    out: dict[str, dict[str, str]] = {}
    for pair in pairs:
        column, _, name = pair.partition("=")
        table, _, column = column.partition(".")
        if not (table and column and name):
            raise ValueError(f"--rename takes TABLE.COLUMN=NAME, not {pair!r}")
        out.setdefault(table, {})[column] = name
    return out


def _lookup(spark, args) -> None:
    active = ActiveAdvertisers(LogTables(spark, args.tables).advertisers)
    serving.check_model(args.model)
    rows = RankingHistory(spark, args.history).rows().where(F.col("model") == args.model)
    request = (rows, args.model, args.advertiser, as_date(args.as_of), active)
    found = serving.recommendations(*request) if args.days is None else serving.ranking_history(*request, args.days)
    for row in found.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(row[0])


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    master = args.master
    if master is None and not SparkConf().contains("spark.master"):
        master = "local[*]"
    spark = build_session(master, app_name=f"adrank-{args.command}")
    if args.command == "ingest":
        schema = schemas.RAW_PRODUCT_VIEWS if args.log == "product_views" else schemas.RAW_ADS_VIEWS
        query = streams.ingest_log_query(log_stream(spark, args.source, schema), args.log,
                                         args.out, args.checkpoint)
        query.awaitTermination()
        return 0
    if args.command == "lookup":
        _lookup(spark, args)
        return 0
    if args.command == "stats":
        history = RankingHistory(spark, args.history)
        stats.stats_summary(history.rows(), as_date(args.as_of)).write.mode("errorifexists").json(args.out)
        return 0
    t = LogTables(spark, args.tables)
    if getattr(args, "csv", False):
        t = CsvLogs(spark, args.tables, _renamed(args.rename), args.line_breaks)
    if getattr(args, "ingested", None):
        t = IngestedLogs(spark, args.tables, posixpath.join(args.ingested, "product_views"),
                         posixpath.join(args.ingested, "ads_views"))
    if args.command == "daily-run":
        history = RankingHistory(spark, args.history)
        commit = publishing.run_day(spark, t, history, args.stage, as_date(args.run_date), args.mode)
        print(f"published commit {commit}")
    elif args.command == "backfill":
        history = RankingHistory(spark, args.history)
        commits = publishing.backfill_range(
            spark, t, history, as_date(args.first), as_date(args.last),
            days_per_commit=args.days_per_commit, run=args.run, resume=args.resume,
            on_commit=lambda c, lo, hi: print(f"published commit {c}: {lo}..{hi}"))
        print(f"{len(commits)} commits")
    else:
        order = [F.asc_nulls_last(c) for c in reports.REPORT_KEYS]
        if args.report == "visits":
            report = reports.daily_visits(t.product_views)
        else:
            report = reports.daily_ctr(t.ads_views).withColumn(
                "ctr", F.col("ctr").cast("decimal(38,4)").cast("string"))
        csvfiles.export_sorted(report, args.out, list(report.columns), order)
    return 0


if __name__ == "__main__":
    sys.exit(main())
