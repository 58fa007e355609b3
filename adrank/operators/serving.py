"""Recommendation and history lookups, as the recommendation service
answers them, plus batch forms for every active advertiser at once.

Ids are matched as column values, never pasted into query text, so an id
holding a quote is just an unknown id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators.active import ActiveAdvertisers


class RequestRejected(ValueError):
    """A lookup request the service rejects (unknown model or advertiser)."""


def check_model(model: str) -> str:
    """The model must be exactly one of the two published table names."""
    if model not in schemas.MODELS:
        raise RequestRejected(f"unknown model {model!r}; expected one of {list(schemas.MODELS)}")
    return model


def advertiser_exists(active: ActiveAdvertisers, advertiser_id: str) -> bool:
    """Whether ``advertiser_id`` is listed exactly (reads at most one row)."""
    probe = active.ids.where(F.col("advertiser_id") == F.lit(advertiser_id)).limit(1)
    return not probe.isEmpty()


def validate_request(model: str, advertiser_id: str, active: ActiveAdvertisers) -> None:
    """Reject a request the way the service does: the model first, then the
    advertiser."""
    check_model(model)
    if not advertiser_exists(active, advertiser_id):
        raise RequestRejected(f"unknown advertiser {advertiser_id!r}")


def _score_order(model: str) -> list[Column]:
    score = schemas.SCORE_COLUMN[model]
    # A leaked CTR row has a null rate; it sorts first, as a database's
    # descending order puts nulls.
    return [F.desc_nulls_first(score), F.asc("product_id")]


def recommendations(history: DataFrame, model: str, advertiser_id: str,
                    as_of: dt.date, active: ActiveAdvertisers) -> DataFrame:
    """Yesterday's ranking of one advertiser under ``model``, best first.

    ``history`` is that model's table.  Rerun copies are returned as stored.
    Columns: product_id, model, and the model's score (count or ctr).
    """
    validate_request(model, advertiser_id, active)
    score = schemas.SCORE_COLUMN[model]
    day = as_of - dt.timedelta(days=1)
    rows = history.where((F.col("advertiser_id") == F.lit(advertiser_id))
                         & (F.col("date") == F.lit(day)))
    return rows.orderBy(*_score_order(model)).select(
        "product_id", F.lit(model).alias("model"), score)


def ranking_history(history: DataFrame, model: str, advertiser_id: str, as_of: dt.date,
                    active: ActiveAdvertisers, days: int = 7) -> DataFrame:
    """One advertiser's rankings dated on or after ``as_of - days`` (no upper
    bound), newest day first, best first; the date is not returned."""
    validate_request(model, advertiser_id, active)
    score = schemas.SCORE_COLUMN[model]
    since = as_of - dt.timedelta(days=days)
    rows = history.where((F.col("advertiser_id") == F.lit(advertiser_id))
                         & (F.col("date") >= F.lit(since)))
    return rows.orderBy(F.desc("date"), *_score_order(model)).select(
        "product_id", F.lit(model).alias("model"), score)


def _scored(published: DataFrame) -> DataFrame:
    return published.withColumn(
        "score", F.coalesce(F.col("count").cast("double"), F.col("ctr")))


def recommendations_batch(published: DataFrame, active: ActiveAdvertisers,
                          as_of: dt.date) -> DataFrame:
    """Yesterday's rows of both models for every listed advertiser; copies
    and null products kept.  Columns: advertiser_id, model, product_id, score."""
    day = as_of - dt.timedelta(days=1)
    rows = active.keep(published.where(F.col("date") == F.lit(day)))
    return _scored(rows).select("advertiser_id", "model", "product_id", "score")


def history_batch(published: DataFrame, active: ActiveAdvertisers, as_of: dt.date,
                  days: int = 7) -> DataFrame:
    """Rows of both models dated on or after ``as_of - days`` for every listed
    advertiser.  Columns: advertiser_id, model, product_id, date, score."""
    since = as_of - dt.timedelta(days=days)
    rows = active.keep(published.where(F.col("date") >= F.lit(since)))
    return _scored(rows).select("advertiser_id", "model", "product_id", "date", "score")


def busiest_advertiser(history: DataFrame) -> str | None:
    """The advertiser with the most rows in ``history`` (ties: smaller id)."""
    top = (history.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("advertiser_id")).limit(1).collect())
    return top[0]["advertiser_id"] if top else None


# Status of a lookup request, in the order the service checks them.
STATUS_UNKNOWN_MODEL = "unknown_model"
STATUS_UNKNOWN_ADVERTISER = "unknown_advertiser"
STATUS_OK = "ok"


def judge_requests(requests: DataFrame, active: ActiveAdvertisers) -> DataFrame:
    """Status of each (advertiser_id, model) request: unknown model first,
    then unknown advertiser, else ok.  ``requests`` should hold each
    advertiser's requests once; the list is joined on distinct advertisers."""
    advertisers = active.flag(requests.select("advertiser_id").distinct(), "listed")
    judged = requests.join(advertisers, "advertiser_id", "left")
    status = (F.when(~F.col("model").isin(*schemas.MODELS), F.lit(STATUS_UNKNOWN_MODEL))
              .when(~F.col("listed"), F.lit(STATUS_UNKNOWN_ADVERTISER))
              .otherwise(F.lit(STATUS_OK)))
    return judged.select("advertiser_id", "model", status.alias("status"))


def requests_for(advertisers: DataFrame, models: list[str]) -> DataFrame:
    """Every distinct non-null advertiser paired with each model name."""
    ids = advertisers.select("advertiser_id").where(F.col("advertiser_id").isNotNull()).distinct()
    return ids.select("advertiser_id",
                      F.explode(F.array(*[F.lit(m) for m in models])).alias("model"))


def history_advertisers_active(published: DataFrame, active: ActiveAdvertisers) -> DataFrame:
    """Each advertiser of the history once, with whether it is still listed."""
    ids = published.select("advertiser_id").distinct()
    return active.flag(ids).select("advertiser_id", "is_active")


def advertisers_without_recommendations(published: DataFrame, active: ActiveAdvertisers,
                                        as_of: dt.date) -> DataFrame:
    """Listed advertisers with no row of either model dated ``as_of - 1``."""
    day = as_of - dt.timedelta(days=1)
    ranked = published.where(F.col("date") == F.lit(day)).select("advertiser_id")
    return active.distinct_ids().join(ranked, "advertiser_id", "left_anti")
