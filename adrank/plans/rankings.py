"""Ranking jobs over a tables folder: filtered logs and the three models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adrank import schemas
from adrank.functions.dates import as_date
from adrank.operators import rankings as R
from adrank.operators.active import ActiveAdvertisers
from adrank.plans import defaults
from adrank.session import new_run_folder
from adrank.sources.logs import LogTables
from adrank.sources.staging import read_stage, stage_day

def _staged(spark: SparkSession, df: DataFrame, name: str, day: dt.date, schema) -> DataFrame:
    root = new_run_folder(spark, name)
    stage_day(df, root, name, day)
    return read_stage(spark, root, name, schema, day)


def filter_product_views(spark: SparkSession, tables_dir: str,
                         run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """The data day's product views of active advertisers, staged for the
    ranking step and read back: seq, advertiser_id, product_id, date."""
    t = LogTables(spark, tables_dir)
    day = defaults.data_day(as_date(run_date))
    rows = R.active_events(t.product_views, ActiveAdvertisers(t.advertisers), day)
    return _staged(spark, rows, "product_views_filtered", day, schemas.PRODUCT_VIEWS)


def filter_ads_views(spark: SparkSession, tables_dir: str,
                     run_date: dt.date = defaults.RUN_DATE) -> DataFrame:
    """The data day's ad events of active advertisers, any type, staged for
    the CTR step and read back: seq, advertiser_id, product_id, type, date."""
    t = LogTables(spark, tables_dir)
    day = defaults.data_day(as_date(run_date))
    rows = R.active_events(t.ads_views, ActiveAdvertisers(t.advertisers), day)
    return _staged(spark, rows, "ads_views_filtered", day, schemas.ADS_VIEWS)


def top_products(spark: SparkSession, tables_dir: str, run_date: dt.date = defaults.RUN_DATE,
                 k: int = defaults.TOP_K) -> DataFrame:
    """Most-viewed model for the data day, staged and read back."""
    t = LogTables(spark, tables_dir)
    day = defaults.data_day(as_date(run_date))
    ranking = R.top_products(t.product_views, ActiveAdvertisers(t.advertisers), k, day)
    return _staged(spark, ranking, "top_products", day, schemas.TOP_PRODUCT_TABLE)


def top_ctr(spark: SparkSession, tables_dir: str, run_date: dt.date = defaults.RUN_DATE,
            k: int = defaults.TOP_K) -> DataFrame:
    """CTR model (zero impressions count as one) for the data day, staged and
    read back with its click and impression counts."""
    t = LogTables(spark, tables_dir)
    day = defaults.data_day(as_date(run_date))
    ranking = R.top_ctr(t.ads_views, ActiveAdvertisers(t.advertisers), k, day)
    return _staged(spark, ranking, "top_ctr", day, schemas.RANKED_CTR)


def top_ctr_zero(spark: SparkSession, tables_dir: str, run_date: dt.date = defaults.RUN_DATE,
                 k: int = defaults.TOP_K) -> DataFrame:
    """Zero-rule CTR model for the data day."""
    t = LogTables(spark, tables_dir)
    day = defaults.data_day(as_date(run_date))
    return R.top_ctr_zero(t.ads_views, ActiveAdvertisers(t.advertisers), k, day)


def top_ctr_by_id_ties(spark: SparkSession, tables_dir: str,
                       run_date: dt.date = defaults.RUN_DATE, k: int = defaults.TOP_K) -> DataFrame:
    """CTR model with ties broken by product id only (capture order unknown)."""
    t = LogTables(spark, tables_dir)
    day = defaults.data_day(as_date(run_date))
    ranking = R.top_ctr(t.ads_views, ActiveAdvertisers(t.advertisers), k, day, ties="id")
    return ranking.select("advertiser_id", "product_id", "date", "ctr")


def top_products_all_days(spark: SparkSession, tables_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """Most-viewed model for every day of the log in one plan."""
    t = LogTables(spark, tables_dir)
    return R.top_products(t.product_views, ActiveAdvertisers(t.advertisers), k)


def top_ctr_all_days(spark: SparkSession, tables_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """CTR model (zero impressions count as one) for every day in one plan."""
    t = LogTables(spark, tables_dir)
    ranking = R.top_ctr(t.ads_views, ActiveAdvertisers(t.advertisers), k)
    return ranking.select("advertiser_id", "product_id", "date", "ctr")


def top_ctr_zero_all_days(spark: SparkSession, tables_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """Zero-rule CTR model for every day in one plan."""
    t = LogTables(spark, tables_dir)
    return R.top_ctr_zero(t.ads_views, ActiveAdvertisers(t.advertisers), k)
