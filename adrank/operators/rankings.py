"""The two recommendation models: most viewed and highest click-through rate.

Every function takes typed logs (``date`` already a day) and keeps ``date``
as a grouping key, so one day and a whole range of days share the code: a
backfill is the same plan over more days, not a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.ratios import ctr_floor, ctr_zero
from adrank.operators.active import ActiveAdvertisers
from adrank.operators.topk import top_k_per_group

DEFAULT_K = 20
KEYS = ["date", "advertiser_id", "product_id"]


def on_day(df: DataFrame, day: dt.date | None) -> DataFrame:
    """Rows of one day (all rows when ``day`` is None)."""
    return df if day is None else df.where(F.col("date") == F.lit(day))


def on_days(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose day lies in ``[first, last]``."""
    return df.where(F.col("date").between(F.lit(first), F.lit(last)))


def active_events(events: DataFrame, active: ActiveAdvertisers,
                  day: dt.date | None = None) -> DataFrame:
    """One day's (or every day's) rows of active advertisers; every column and
    every repeated row kept, null products kept, rows without a day dropped."""
    dated = events.where(F.col("date").isNotNull())
    return active.keep(on_day(dated, day))


def _aggregate_active(df: DataFrame, active: ActiveAdvertisers | None,
                      aggregate) -> DataFrame:
    """``aggregate`` over the active rows; ``active=None`` means the rows are
    already filtered (for example, read back from a filtered stage)."""
    return aggregate(df) if active is None else active.then_aggregate(df, aggregate)


def _ranked_rows(events: DataFrame) -> DataFrame:
    return events.where(F.col("date").isNotNull() & F.col("product_id").isNotNull())


def view_counts(views: DataFrame) -> DataFrame:
    """Views per (date, advertiser, product); repeated rows count each time."""
    return _ranked_rows(views).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("count"))


def pair_counts(ads: DataFrame) -> DataFrame:
    """Per (date, advertiser, product): exact ``click`` and ``impression``
    counts, all events, and the first capture number (the order tie-break).

    One aggregate replaces the per-row window totals followed by a keyed
    de-duplication: it shuffles each key's partial sums once.
    """
    t = F.col("type")
    return _ranked_rows(ads).groupBy(*KEYS).agg(
        F.count_if(t == F.lit("click")).alias("clicks"),
        F.count_if(t == F.lit("impression")).alias("impressions"),
        F.count(F.lit(1)).alias("events"),
        F.min("seq").alias("first_seq"),
    )


def rank_by_views(counts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` most viewed products per advertiser and day; ties go to the
    smaller product id."""
    top = top_k_per_group(counts, ["date", "advertiser_id"],
                          [F.desc("count"), F.asc("product_id")], k)
    return top.select("advertiser_id", "product_id", "date", "count")


def top_products(views: DataFrame, active: ActiveAdvertisers | None, k: int = DEFAULT_K,
                 day: dt.date | None = None) -> DataFrame:
    """Most-viewed model: each active advertiser's ``k`` most viewed products
    per day.  Columns: advertiser_id, product_id, date, count."""
    counts = _aggregate_active(on_day(views, day), active, view_counts)
    return rank_by_views(counts, k)


def rank_by_ctr(counts: DataFrame, k: int = DEFAULT_K, ties: str = "seq") -> DataFrame:
    """Rank pair counts by ``ctr`` = clicks / max(impressions, 1).

    ``ties='seq'`` breaks equal rates by the pair's first capture that day
    (the product seen first wins), then the product id; ``ties='id'`` by the
    product id alone, for logs whose capture order is unknown.
    """
    if ties not in ("seq", "id"):
        raise ValueError(f"ties must be 'seq' or 'id', not {ties!r}")
    rated = counts.withColumn("ctr", ctr_floor("clicks", "impressions"))
    order = [F.desc("ctr")]
    if ties == "seq":
        order.append(F.asc("first_seq"))
    order.append(F.asc("product_id"))
    return top_k_per_group(rated, ["date", "advertiser_id"], order, k)


def top_ctr(ads: DataFrame, active: ActiveAdvertisers | None, k: int = DEFAULT_K,
            day: dt.date | None = None, ties: str = "seq") -> DataFrame:
    """CTR model, zero impressions counted as one: each active advertiser's
    ``k`` highest-rate products per day.  Any event makes a pair a candidate.
    Columns: advertiser_id, product_id, date, ctr, impressions, clicks."""
    counts = _aggregate_active(on_day(ads, day), active, pair_counts)
    return rank_by_ctr(counts, k, ties).select(
        "advertiser_id", "product_id", "date", "ctr", "impressions", "clicks")


def top_ctr_zero(ads: DataFrame, active: ActiveAdvertisers | None, k: int = DEFAULT_K,
                 day: dt.date | None = None) -> DataFrame:
    """Zero-rule CTR model: clicks / impressions, 0.0 without impressions;
    pairs with neither clicks nor impressions are not candidates; ties go to
    the smaller product id.  Columns: advertiser_id, product_id, date, ctr."""
    counts = _aggregate_active(on_day(ads, day), active, pair_counts)
    rated = (counts.where((F.col("clicks") + F.col("impressions")) > 0)
             .withColumn("ctr", ctr_zero("clicks", "impressions")))
    top = top_k_per_group(rated, ["date", "advertiser_id"],
                          [F.desc("ctr"), F.asc("product_id")], k)
    return top.select("advertiser_id", "product_id", "date", "ctr")


def as_published(top_products_df: DataFrame | None, top_ctr_df: DataFrame | None) -> DataFrame:
    """Both rankings as one table: model, advertiser_id, product_id, date,
    count (most-viewed rows) and ctr (CTR rows), the other score null."""
    parts = []
    if top_products_df is not None:
        parts.append(top_products_df.select(
            F.lit(schemas.TOP_PRODUCT).alias("model"), "advertiser_id", "product_id", "date",
            F.col("count").cast("bigint").alias("count"), F.lit(None).cast("double").alias("ctr")))
    if top_ctr_df is not None:
        parts.append(top_ctr_df.select(
            F.lit(schemas.TOP_CTR).alias("model"), "advertiser_id", "product_id", "date",
            F.lit(None).cast("bigint").alias("count"), F.col("ctr").cast("double").alias("ctr")))
    if not parts:
        raise ValueError("nothing to publish")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
