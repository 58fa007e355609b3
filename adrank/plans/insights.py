"""Jobs that look further than a day's ranking: trends, forecasts and model quality."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.functions.dates import as_date
from adrank.operators import quality, reach, trends
from adrank.operators.active import ActiveAdvertisers
from adrank.operators.rankings import as_published
from adrank.plans import defaults
from adrank.plans.monitoring import recommendation_backtest
from adrank.session import new_run_folder
from adrank.sources.history import day_range
from adrank.sources.logs import LogTables


def smoothed_ctr_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by a click-through rate that trusts few events less."""
    t = LogTables(spark, tables_dir)
    return quality.smoothed_ctr(t.raw("ads_views"), ActiveAdvertisers(t.advertisers), defaults.TOP_K)


def trending_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's products whose views rise most against their usual level."""
    t = LogTables(spark, tables_dir)
    return trends.trending_products(t.product_views, ActiveAdvertisers(t.advertisers), defaults.TOP_K)


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the two published rankings of an advertiser and day agree."""
    t = LogTables(spark, tables_dir)
    return quality.model_agreement(as_published(t.top_product_df, t.top_ctr_df))


def backtest_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser, the model with the higher next-day CTR, if it is more than chance."""
    path = posixpath.join(new_run_folder(spark, "backtest_confidence"), "outcomes")
    recommendation_backtest(spark, tables_dir).write.parquet(path)
    return quality.backtest_confidence(spark.read.parquet(path))


def advertiser_volume_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertisers whose share of a log's traffic changed for good, and since when."""
    t = LogTables(spark, tables_dir)
    views, ads = (df.select(F.lit(log).alias("log"), "advertiser_id", "date")
                  for log, df in (("product_views", t.product_views), ("ads_views", t.ads_views)))
    return trends.volume_shifts(views.unionByName(ads))


def forecast_ad_events(spark: SparkSession, tables_dir: str,
                       last: dt.date = defaults.FORECAST_FROM) -> DataFrame:
    """Each active advertiser's expected ad events for the week after ``last``."""
    t = LogTables(spark, tables_dir)
    return trends.forecast_events(t.ads_views, ActiveAdvertisers(t.advertisers), as_date(last))


def catalogue_reach(spark: SparkSession, tables_dir: str, first: dt.date = defaults.RANGE_FIRST,
                    last: dt.date = defaults.RANGE_LAST, days: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Products viewed, advertised or both in the days up to each date of the range.

    The logs are summed up once into stored daily summaries; every range is
    answered from those alone."""
    t = LogTables(spark, tables_dir)
    path = posixpath.join(new_run_folder(spark, "catalogue_reach"), "summaries")
    (reach.daily_summaries(t.product_views, t.ads_views, ActiveAdvertisers(t.advertisers))
     .hint("rebalance", "date").write.partitionBy("date").parquet(path))
    ranges = day_range(spark, as_date(first), as_date(last)).withColumn(
        "days", F.explode(F.array(*[F.lit(n) for n in days])))
    stored = spark.read.schema("advertiser_id string, log string, products binary, date date").parquet(path)
    return reach.reach(stored, ranges)
