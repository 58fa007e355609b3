"""Judging the two models: smoothed rates, agreement, and whether a lead is chance."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators.active import ActiveAdvertisers
from adrank.operators.rankings import DEFAULT_K
from adrank.operators.topk import top_k_per_group


def smoothed_ctr(ads: DataFrame, active: ActiveAdvertisers, k: int = DEFAULT_K) -> DataFrame:
    """Each active advertiser's ``k`` products with the highest smoothed CTR, over all days.

    A product's rate r = clicks / impressions is drawn towards its
    advertiser's mean m: score = m + s (r - m) / (s + m / impressions), where
    s is how much the advertiser's rates vary beyond what chance explains (empirical Bayes).
    Few impressions leave the score near m, none leave it at m.  Dates are not looked at.
    """
    t = F.col("type")

    def counted(df: DataFrame) -> DataFrame:
        return df.where(F.col("product_id").isNotNull()).groupBy("advertiser_id", "product_id").agg(
            F.count_if(t == F.lit("click")).alias("clicks"), F.count_if(t == F.lit("impression")).alias("impressions"))
    counts = active.then_aggregate(ads, counted)
    c, i = F.col("clicks"), F.col("impressions")
    shown = F.when(i > 0, c)
    priors = counts.groupBy("advertiser_id").agg(
        (F.sum(shown) / F.nullif(F.sum(i), F.lit(0))).alias("m"), F.avg(F.when(i > 0, i)).alias("mean_i"),
        (F.sum(F.when(i > 0, c * c / i)) / F.nullif(F.sum(i), F.lit(0))).alias("square"))
    m = F.col("m")
    # sum(i (r - m)²) / sum(i) = sum(c² / i) / sum(i) - m², since m is the weighted mean.
    s = F.greatest(F.col("square") - m * m - m / F.col("mean_i"), F.lit(0.0))
    pulled = F.when((i > 0) & (F.col("s") > 0), m + F.col("s") * (c / i - m) / (F.col("s") + m / i)).otherwise(m)
    scored = (counts.join(priors.withColumn("s", s), "advertiser_id")
              .withColumn("score", F.round(F.coalesce(pulled, F.lit(0.0)), 9)))
    return top_k_per_group(scored, ["advertiser_id"], [F.desc("score"), F.asc("product_id")], k).select(
        "advertiser_id", "product_id", "score", "clicks", "impressions")


def overlap(depths: Column, one: Column, two: Column, p: float) -> Column:
    """Extrapolated rank-biased overlap of two rankings of lengths ``one`` and ``two``;
    ``depths`` holds, per common item, the place at which both rankings have named it."""
    short, long = F.least(one, two), F.greatest(one, two)
    shared = lambda d: F.size(F.filter(depths, lambda x: x <= d)).cast("double")
    weight = lambda d: F.pow(F.lit(p), d)

    def term(total, d):
        beyond = F.when(d > short, shared(short) * (d - short) / (short * d)).otherwise(0.0)
        return total + (shared(d) / d + beyond) * weight(d)
    summed = F.aggregate(F.sequence(F.lit(1), long), F.lit(0.0), term)
    tail = ((shared(long) - shared(short)) / long + shared(short) / short) * weight(long)
    return F.lit((1 - p) / p) * summed + tail


def model_agreement(published: DataFrame, p: float = 0.9) -> DataFrame:
    """Per advertiser and day ranked by both models: how many products they share
    (``common``) and how alike the order is (``agreement``, 0 to 1).

    ``published`` holds both histories.  Repeated rows count once, with their best score;
    products without a score come first, ties go to the smaller id.  A pair of
    rankings is as long as what one run published, so it fits one row.
    """
    score = F.when(F.col("model") == schemas.TOP_PRODUCT, F.col("count").cast("double")).otherwise(F.col("ctr"))
    best = (published.where(F.col("product_id").isNotNull())
            .groupBy("advertiser_id", "date", "model", "product_id").agg(F.max(score).alias("score")))
    places = top_k_per_group(best, ["advertiser_id", "date", "model"],
                             [F.desc_nulls_first("score"), F.asc("product_id")], 2**31 - 1, rank_col="place")
    in_model = lambda model: F.max(F.when(F.col("model") == model, F.col("place")))
    both = places.groupBy("advertiser_id", "date", "product_id").agg(
        in_model(schemas.TOP_PRODUCT).alias("a"), in_model(schemas.TOP_CTR).alias("b"))
    pairs = both.groupBy("advertiser_id", "date").agg(
        F.max("a").alias("one"), F.max("b").alias("two"),
        F.collect_list(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.greatest("a", "b"))).alias("depths"))
    return pairs.where("one is not null and two is not null").select(
        "advertiser_id", "date", F.size("depths").cast("bigint").alias("common"),
        overlap(F.col("depths"), F.col("one"), F.col("two"), p).alias("agreement"))


def poisson_draw(*keys: Column) -> Column:
    """A number from a Poisson distribution with mean 1, fixed by a hash of ``keys``."""
    u = F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / F.lit(float(1 << 52))
    chances = itertools.accumulate(math.exp(-1) / math.factorial(n) for n in range(18))
    return sum(((u >= F.lit(c)).cast("int") for c in chances), F.lit(0))


def backtest_confidence(outcomes: DataFrame, draws: int = 4000) -> DataFrame:
    """Which model's recommendations earn the higher next-day CTR, and how sure that is.

    ``outcomes`` are next-day results per date, advertiser and model.  One row per
    advertiser and one (null advertiser) over all.  ``low`` and ``high`` limit the
    central 95% of the difference over ``draws`` repetitions in which each date counts
    as often as a Poisson number says (bootstrap); the numbers come from hashes, so
    reruns agree.  An advertiser's dates, one row each however many events they have, meet
    in one task and are repeated there, so only they are shuffled.  All tasks share the
    numbers, ``draws`` bytes a date.
    """
    def of(model: str, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("model") == model, F.col(value))), F.lit(0)).cast("bigint")
    sums = [of(m, v).alias(f"{v}_{m}") for m in schemas.MODELS for v in ("clicks", "impressions")]
    by_date = outcomes.groupBy("advertiser_id", "date").agg(*sums)
    total = outcomes.groupBy("date").agg(*sums).withColumn("advertiser_id", F.lit(None).cast("string"))
    rows = by_date.unionByName(total)

    def rate(model: str) -> Column:
        return F.sum(f"clicks_{model}") / F.greatest(F.sum(f"impressions_{model}"), F.lit(1))
    one, two = schemas.TOP_PRODUCT, schemas.TOP_CTR
    seen = rows.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("days"), rate(one).alias("ctr_top_product"), rate(two).alias("ctr_top_ctr"))
    numbers = F.transform(F.sequence(F.lit(1), F.lit(draws)), lambda draw: poisson_draw(F.col("date"), draw).cast("byte"))
    times = outcomes.sparkSession.sparkContext.broadcast(
        {r["date"]: np.array(r["times"], np.int8)
         for r in outcomes.select("date").distinct().withColumn("times", numbers).collect()})

    def central(days: pd.DataFrame) -> pd.DataFrame:
        repeated = np.stack([times.value[date] for date in days["date"]], axis=1).astype(np.int64)
        total_of = lambda value, model: repeated @ days[f"{value}_{model}"].to_numpy()
        ctr = lambda model: total_of("clicks", model) / np.maximum(total_of("impressions", model), 1)
        low, high = np.quantile(ctr(two) - ctr(one), [0.025, 0.975])
        return pd.DataFrame({"of": days["advertiser_id"].iloc[:1], "low": low, "high": high})

    limits = rows.groupBy("advertiser_id").applyInPandas(central, "of string, low double, high double")
    return seen.join(limits, F.col("advertiser_id").eqNullSafe(F.col("of"))).select(
        "advertiser_id", "days", "ctr_top_product", "ctr_top_ctr",
        (F.col("ctr_top_ctr") - F.col("ctr_top_product")).alias("difference"), "low", "high",
        F.when(F.col("low") > 0, two).when(F.col("high") < 0, one).alias("better"))
