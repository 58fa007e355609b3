"""Daily report jobs over the whole logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank.operators import reports
from adrank.sources.logs import LogTables


def report_daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per advertiser, product and day, every row of the log."""
    return reports.daily_visits(LogTables(spark, tables_dir).product_views)


def report_daily_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CTR per advertiser, product and day to four decimals, every ad event."""
    return reports.daily_ctr(LogTables(spark, tables_dir).ads_views)
