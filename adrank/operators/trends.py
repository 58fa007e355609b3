"""How volumes develop: rising products, lasting shifts and a week's forecast."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.operators.active import ActiveAdvertisers
from adrank.operators.rankings import DEFAULT_K, view_counts
from adrank.operators.topk import top_k_per_group

LOG_KEYS = ["log", "advertiser_id"]


def trending_products(views: DataFrame, active: ActiveAdvertisers, k: int = DEFAULT_K,
                      fast: float = 0.5, slow: float = 0.125) -> DataFrame:
    """Per active advertiser and day, the ``k`` products whose views rise most
    above their own usual level.

    Two running averages per product start at zero and move towards each
    day's views by the shares ``fast`` and ``slow`` (fast > slow) of the
    difference; the score is fast minus slow, to nine decimals.  Days without views
    count as zero.  Both averages fade by a fixed factor a day, and the fast
    one is at most fast/slow times the slow one, so a score stays above zero
    only a few days after a view: only those days are looked at, not the whole
    calendar.  A product's days are folded in one array, as long as the log
    has days.
    """
    counts = active.then_aggregate(views, view_counts)
    last = F.lit(views.agg(F.max("date")).first()[0]).cast("date")
    # (1 - fast)^n * fast > (1 - slow)^n * slow holds for n up to this.
    lasting = math.ceil(math.log(fast / slow) / math.log((1 - slow) / (1 - fast))) - 1
    days = counts.groupBy("advertiser_id", "product_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "count"))).alias("days"))

    def level(seen, day, share: float):
        faded = lambda x: F.pow(F.lit(1 - share), F.date_diff(day, x["date"]))
        return F.aggregate(seen, F.lit(0.0), lambda total, x: total + F.lit(share) * x["count"] * faded(x))

    def following(x, i):
        seen, after = F.slice("days", F.lit(1), i + 1), F.get("days", i + 1)["date"]
        found = F.transform(F.sequence(F.lit(0), F.lit(lasting)), lambda n: F.struct(
            F.date_add(x["date"], n).alias("date"), F.when(n == 0, x["count"]).otherwise(F.lit(0)).alias("views"),
            F.round(level(seen, F.date_add(x["date"], n), fast) - level(seen, F.date_add(x["date"], n), slow), 9).alias("score")))
        return F.filter(found, lambda d: (d["score"] > 0) & (d["date"] <= F.least(last, F.date_sub(after, 1))))

    scored = days.select("advertiser_id", "product_id", F.inline(F.flatten(F.transform("days", following))))
    return top_k_per_group(scored, ["advertiser_id", "date"], [F.desc("score"), F.asc("product_id")], k).select(
        "advertiser_id", "product_id", "date", "views", "score")


def volume_shifts(events: DataFrame, alarm_above: float = 1.63) -> DataFrame:
    """Per log and advertiser, since when its share of the log changed most.

    ``events`` holds ``log``, ``advertiser_id`` and ``date``, a row per event.  For
    a day t, an advertiser's gap is the part of its events up to t minus the
    part of all events up to t; the largest one is the Kolmogorov-Smirnov
    distance, so days that are busy for all alike cancel out.  Between two of
    an advertiser's days the gap only falls, so its own days and the log's
    days before them are the only candidates.  Gaps are compared as whole numbers.
    """
    daily = events.where(F.col("date").isNotNull() & F.col("advertiser_id").isNotNull()).groupBy(
        *LOG_KEYS, "date").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("log").orderBy("date")
    calendar = (daily.groupBy("log", "date").agg(F.sum("n").alias("n"))
                .withColumn("all_to", F.sum("n").over(by_day)).withColumn("all", F.sum("n").over(Window.partitionBy("log")))
                .withColumn("day_before", F.lag("date").over(by_day)).drop("n"))
    own = Window.partitionBy(*LOG_KEYS).orderBy("date")
    running = (daily.withColumn("own_to", F.sum("n").over(own))
               .withColumn("own", F.sum("n").over(Window.partitionBy(*LOG_KEYS)))
               .join(F.broadcast(calendar), ["log", "date"]))  # a row per log and day
    n = F.col("n")
    days = F.array(F.struct("date", "own_to", "all_to"),
                   F.struct(F.col("day_before").alias("date"), (F.col("own_to") - n).alias("own_to"),
                            F.lit(None).cast("bigint").alias("all_to")))
    # The day before a first own day needs that day's running total of the log.
    before = F.broadcast(calendar.select("log", F.col("date").alias("to"), F.col("all_to").alias("known")))
    candidates = (running.select(*LOG_KEYS, "own", "all", F.explode(days).alias("d")).where("d.date is not null")
                  .select(*LOG_KEYS, "own", "all", F.col("d.date").alias("to"), "d.own_to")
                  .join(before, ["log", "to"]).withColumnRenamed("known", "all_to"))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    gap = F.abs(exact("own_to", "all") - exact("all_to", "own"))
    most = candidates.groupBy(*LOG_KEYS).agg(
        F.max_by(F.struct("*"), F.struct(gap, -F.unix_date("to"))).alias("m")).select("m.*")
    distance = F.abs(F.col("own_to") / F.col("own") - F.col("all_to") / F.col("all"))
    later = F.col("all") - F.col("all_to")
    return most.select(
        *LOG_KEYS, F.col("own").alias("events"), F.col("to").alias("date"), distance.alias("distance"),
        (F.col("own_to") / F.col("all_to")).alias("before"),
        F.when(later > 0, (F.col("own") - F.col("own_to")) / later).alias("after"),
        (distance * F.sqrt("own") > alarm_above).alias("alarm"))


def forecast_events(events: DataFrame, active: ActiveAdvertisers, last: dt.date, days: int = 7,
                    weeks: int = 3) -> DataFrame:
    """Expected events per active advertiser for each of the ``days`` after ``last``.

    The forecast is the mean of the same weekday in the ``weeks`` before, days
    without events counted as zero: volumes follow the week, and the mean
    evens out single days.  Only events up to ``last`` are used; an advertiser
    with none in those weeks gets zeros.
    """
    def counted(df: DataFrame) -> DataFrame:
        return df.where(F.col("date") <= F.lit(last)).groupBy("advertiser_id", "date").agg(F.count(F.lit(1)).alias("n"))
    ahead = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=days)))
    # A past day counts for the first forecast day of its weekday and those whole weeks later.
    back = F.date_diff(F.lit(last), F.col("date"))
    used = F.when(back < 7 * weeks, F.filter(ahead, lambda d: F.date_diff(d, F.col("date")) % 7 == 0))
    counts = active.then_aggregate(events, counted)
    shares = counts.select("advertiser_id", F.explode(F.transform(ahead, lambda d: F.struct(
        d.alias("date"), F.when(F.array_contains(used, d), F.col("n")).otherwise(0).alias("n")))).alias("d"))
    return shares.groupBy("advertiser_id", F.col("d.date").alias("date")).agg(
        (F.sum("d.n") / F.lit(float(weeks))).alias("events"))
