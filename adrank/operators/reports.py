"""Daily visit and CTR reports over the whole logs: every advertiser, every
day, no top-k.  Null keys form their own groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.functions.ratios import ctr_zero, round_half_even_exact

REPORT_KEYS = ["advertiser_id", "product_id", "date"]


def _sorted(df: DataFrame) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in REPORT_KEYS])


def daily_visits(views: DataFrame) -> DataFrame:
    """Views per (advertiser, product, day), sorted by those keys, nulls last.
    Columns: advertiser_id, product_id, date, count."""
    counts = views.groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("count"))
    return _sorted(counts)


def daily_ctr(ads: DataFrame, digits: int = 4) -> DataFrame:
    """CTR per (advertiser, product, day) over every event type: exact
    ``click`` rows over exact ``impression`` rows, 0.0 without impressions,
    rounded by the exact binary value.  Columns: advertiser_id, product_id,
    date, ctr."""
    t = F.col("type")
    counts = ads.groupBy(*REPORT_KEYS).agg(
        F.count_if(t == F.lit("click")).alias("clicks"),
        F.count_if(t == F.lit("impression")).alias("impressions"))
    rated = counts.select(*REPORT_KEYS, round_half_even_exact(
        ctr_zero("clicks", "impressions"), digits).alias("ctr"))
    return _sorted(rated)
