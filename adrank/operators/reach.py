"""Catalogue reach over any range of days, from stored daily summaries.

A day's summary is a theta sketch of the products an advertiser had in one log that
day.  Sketches unite over days and intersect between the logs, which plain counts cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.operators.active import ActiveAdvertisers

# A sketch is exact up to 2^14 products; beyond, its standard error is 0.8%.
LG_ENTRIES = 14


def daily_summaries(views: DataFrame, ads: DataFrame, active: ActiveAdvertisers) -> DataFrame:
    """``advertiser_id, date, log, products``: one sketch per active advertiser, day and log."""
    def sketched(df: DataFrame) -> DataFrame:
        return df.where(F.col("date").isNotNull()).groupBy("advertiser_id", "date").agg(
            F.theta_sketch_agg("product_id", LG_ENTRIES).alias("products"))
    parts = [active.then_aggregate(df, sketched).withColumn("log", F.lit(log))
             for log, df in (("product_views", views), ("ads_views", ads))]
    return parts[0].unionByName(parts[1]).select("advertiser_id", "date", "log", "products")


def reach(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct products viewed, advertised, in either log and in both, per advertiser and range.

    ``ranges`` holds ``date`` and ``days``: the days that end on the date.  It is
    a short list of calendar ranges, so the days they cover are broadcast.  A range
    without rows of an advertiser has no row.
    """
    covered = F.explode(F.sequence(F.date_sub("date", F.col("days") - 1), F.col("date")))
    ends = F.broadcast(ranges.select(F.col("date").alias("end"), "days", covered.alias("date")))
    of = lambda log: F.theta_union_agg(F.when(F.col("log") == log, F.col("products")), LG_ENTRIES)
    joined = summaries.join(ends, "date").groupBy("advertiser_id", "end", "days").agg(
        of("product_views").alias("v"), of("ads_views").alias("a"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return joined.select(
        "advertiser_id", F.col("end").alias("date"), "days", size("v").alias("viewed"), size("a").alias("advertised"),
        size(F.theta_union("v", "a", LG_ENTRIES)).alias("either"), size(F.theta_intersection("v", "a")).alias("both"))
