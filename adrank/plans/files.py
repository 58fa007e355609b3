"""Jobs that read and write files: ingesting the logs, staging a day, CSV
snapshots and histories, and report exports."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import as_date
from adrank.operators import rankings as R
from adrank.operators import reports
from adrank.operators.active import ActiveAdvertisers
from adrank.plans import defaults
from adrank.session import new_run_folder
from adrank.sources import csvfiles, ingest
from adrank.sources.logs import LogTables, distinct_advertisers, read_advertiser_csv
from adrank.sources.staging import read_stage, stage_day, stage_days

VISITS_HEADER = ["advertiser_id", "product_id", "date", "count"]
CTR_HEADER = ["advertiser_id", "product_id", "date", "ctr"]


def _ingest(spark: SparkSession, typed: DataFrame, name: str, schema) -> DataFrame:
    target = posixpath.join(new_run_folder(spark, f"ingest_{name}"), name)
    ingest.write_partitioned(typed, target)
    return ingest.read_partitioned(spark, target, schema)


def ingest_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product-view log typed and partitioned by day; undated rows set aside."""
    return _ingest(spark, LogTables(spark, tables_dir).product_views, "product_views",
                   schemas.PRODUCT_VIEWS)


def ingest_ads_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad-event log typed and partitioned by day; undated rows set aside."""
    return _ingest(spark, LogTables(spark, tables_dir).ads_views, "ads_views", schemas.ADS_VIEWS)


def ingest_advertiser_ids(spark: SparkSession, tables_dir: str, csv_list: str | None = None) -> DataFrame:
    """The active list as exact text, each id once; from the headed CSV
    ``csv_list`` (LF or CRLF line ends) when given, else from the tables."""
    if csv_list is not None:
        return distinct_advertisers(read_advertiser_csv(spark, csv_list))
    return distinct_advertisers(LogTables(spark, tables_dir).raw("advertiser_ids"))


def staged_day_roundtrip(spark: SparkSession, tables_dir: str,
                         day: dt.date = defaults.STAGE_DAY) -> DataFrame:
    """Stage one day's active ad events twice (the rerun replaces the
    first) and read back that day only."""
    t = LogTables(spark, tables_dir)
    day = as_date(day)
    root = new_run_folder(spark, "staged_day_roundtrip")
    rows = R.active_events(t.ads_views, ActiveAdvertisers(t.advertisers), day)
    stage_day(rows, root, "ads_views_filtered", day)
    stage_day(rows, root, "ads_views_filtered", day)
    return read_stage(spark, root, "ads_views_filtered", schemas.ADS_VIEWS, day)


def csv_snapshot(spark: SparkSession, tables_dir: str,
                 days: tuple[dt.date, ...] = defaults.SNAPSHOT_DAYS) -> DataFrame:
    """Write the most-viewed ranking of each day in turn to one CSV snapshot
    path; read back, only the last day's ranking remains."""
    t = LogTables(spark, tables_dir)
    active = ActiveAdvertisers(t.advertisers)
    path = posixpath.join(new_run_folder(spark, "csv_snapshot"), "top_product_latest")
    for day in days:
        csvfiles.write_snapshot(R.top_products(t.product_views, active, defaults.TOP_K,
                                               as_date(day)), path)
    return csvfiles.read_typed(spark, path, schemas.TOP_PRODUCT_TABLE)


def csv_append_history(spark: SparkSession, tables_dir: str,
                       first: dt.date = defaults.RANGE_FIRST,
                       last: dt.date = defaults.RANGE_LAST) -> DataFrame:
    """Append the most-viewed ranking of each day of the range, in order, to
    one CSV history; read the history back.  All days are ranked in one plan
    into a stage partitioned by day, so each append reads only its ranking."""
    root = new_run_folder(spark, "csv_append_history")
    t = LogTables(spark, tables_dir)
    views = R.on_days(t.product_views, as_date(first), as_date(last))
    stage_days(R.top_products(views, ActiveAdvertisers(t.advertisers), defaults.TOP_K), root, "top_products")
    ranked = read_stage(spark, root, "top_products", schemas.TOP_PRODUCT_TABLE)
    path = posixpath.join(root, "top_product_history")
    day = as_date(first)
    while day <= as_date(last):
        csvfiles.append_history(R.on_day(ranked, day), path)
        day += dt.timedelta(days=1)
    return csvfiles.read_typed(spark, path, schemas.TOP_PRODUCT_TABLE)


def _report_order():
    return [F.asc_nulls_last(c) for c in reports.REPORT_KEYS]


def report_export_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the daily visits report as sorted CSV; return it read back in order."""
    path = posixpath.join(new_run_folder(spark, "report_export_visits"), "visits")
    report = reports.daily_visits(LogTables(spark, tables_dir).product_views)
    csvfiles.export_sorted(report, path, VISITS_HEADER, _report_order())
    return csvfiles.read_typed(spark, path, schemas.TOP_PRODUCT_TABLE).orderBy(*_report_order())


def report_export_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the daily CTR report as sorted CSV (rates written as plain
    four-decimal text); return it read back in order."""
    path = posixpath.join(new_run_folder(spark, "report_export_ctr"), "ctr")
    report = reports.daily_ctr(LogTables(spark, tables_dir).ads_views)
    text = report.withColumn("ctr", F.col("ctr").cast("decimal(38,4)").cast("string"))
    csvfiles.export_sorted(text, path, CTR_HEADER, _report_order())
    return csvfiles.read_typed(spark, path, schemas.TOP_CTR_TABLE).orderBy(*_report_order())
