"""Statistics of the recommendation service over the published history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank import schemas


def ranked_advertisers(published: DataFrame) -> DataFrame:
    """Every advertiser either model ever ranked, once."""
    return published.select("advertiser_id").distinct()


def ranked_advertisers_by_model(published: DataFrame) -> DataFrame:
    """For each model, the advertisers it ever ranked."""
    return published.select("model", "advertiser_id").distinct()


def _top_n(df: DataFrame, score: str, n: int) -> DataFrame:
    return df.orderBy(F.desc(score), F.asc("advertiser_id")).limit(n)


def recommendation_volume(history: DataFrame, as_of: dt.date, days: int = 7,
                          n: int = 20) -> DataFrame:
    """The ``n`` advertisers with the most rows having a product, dated on or
    after ``as_of - days`` (no upper bound); rerun copies count each time.

    It counts rows and does not compare days, whatever the service's label
    says.  Columns: advertiser_id, volume.
    """
    since = as_of - dt.timedelta(days=days)
    volume = (history.where(F.col("date") >= F.lit(since))
              .groupBy("advertiser_id").agg(F.count("product_id").alias("volume")))
    return _top_n(volume, "volume", n)


def recommendation_volume_both(published: DataFrame, as_of: dt.date, days: int = 7,
                               n: int = 20) -> DataFrame:
    """Both volume lists, most-viewed first, each by volume descending.
    Columns: model, advertiser_id, volume."""
    parts = []
    for position, model in enumerate(schemas.MODELS):
        top = recommendation_volume(published.where(F.col("model") == F.lit(model)), as_of, days, n)
        parts.append(top.select(F.lit(position).alias("_m"), F.lit(model).alias("model"),
                                "advertiser_id", "volume"))
    both = parts[0].unionByName(parts[1])
    return both.orderBy("_m", F.desc("volume"), F.asc("advertiser_id")).drop("_m")


def union_triples(published: DataFrame) -> DataFrame:
    """Distinct (advertiser, date, product) over both models, null product
    counting as one product."""
    return published.select("advertiser_id", "date", "product_id").distinct()


def model_union_score(published: DataFrame, n: int = 20) -> DataFrame:
    """Per advertiser, the sum over days of the number of distinct products
    either model recommended; the ``n`` highest.  More agreement between the
    models gives a lower score.  Columns: advertiser_id, score."""
    score = union_triples(published).groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("score"))
    return _top_n(score, "score", n)


def model_union_products_per_day(published: DataFrame) -> DataFrame:
    """Per (advertiser, date) of either table, distinct products of both
    models, a null product counting as one."""
    return union_triples(published).groupBy("advertiser_id", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"))


def recommendation_rows_per_day(published: DataFrame) -> DataFrame:
    """Rows with a product per model, advertiser and date; copies count."""
    return published.groupBy("model", "advertiser_id", "date").agg(
        F.count("product_id").cast("bigint").alias("products"))


def stats_summary(published: DataFrame, as_of: dt.date, days: int = 7, n: int = 20) -> DataFrame:
    """All statistics as one flat table: metric ('advertisers', 'volume',
    'model_union'), model (volume rows only), advertiser_id, score."""
    m1 = ranked_advertisers(published).select(
        F.lit("advertisers").alias("metric"), F.lit(None).cast("string").alias("model"),
        "advertiser_id", F.lit(None).cast("bigint").alias("score"))
    m2 = recommendation_volume_both(published, as_of, days, n).select(
        F.lit("volume").alias("metric"), "model", "advertiser_id",
        F.col("volume").cast("bigint").alias("score"))
    m3 = model_union_score(published, n).select(
        F.lit("model_union").alias("metric"), F.lit(None).cast("string").alias("model"),
        "advertiser_id", F.col("score").cast("bigint").alias("score"))
    return m1.unionByName(m2).unionByName(m3)


# Section labels and field names of the service's statistics document, as
# the service writes them (Spanish, accents and one trailing space included).
SECTION_ADVERTISERS = "Métrica1:Listado de todos los advertiser_id diferentes"
SECTION_VOLUME = "Métrica2:Variación en la recomendación por advertiser últimos 7 días"
SECTION_UNION = "Metrica3:Advertisers con mas estabilidad en la recomendación por modelo en los últimos 7 días "
SECTIONS = [SECTION_ADVERTISERS, SECTION_VOLUME, SECTION_UNION]
FIELD_VOLUME_ID = {schemas.TOP_PRODUCT: "advertiser_id_top_product",
                   schemas.TOP_CTR: "advertiser_id_top_ctr"}
FIELD_VOLUME_SCORE = {schemas.TOP_PRODUCT: "scoring_iguales_top_product",
                      schemas.TOP_CTR: "scoring_iguales_top_ctr"}
FIELD_UNION_ID = "advertiser_id_mas_estables"


def stats_document_items(published: DataFrame, as_of: dt.date, days: int = 7,
                         n: int = 20) -> DataFrame:
    """The statistics document as one row per list item.

    The document is ``{section: [item, ...], ...}``; each row carries its
    ``section`` label, its ``position`` in that list and the ``item`` as a
    JSON object with the service's field names.  One row per item means no
    task has to hold the unbounded advertiser list.  That list is a set in
    the service, so its items have no position (null) and sort by id; the
    two bounded top lists are numbered in their order.
    """
    m1 = ranked_advertisers(published).select(
        F.lit(SECTION_ADVERTISERS).alias("section"),
        F.lit(None).cast("int").alias("position"),
        F.to_json(F.struct("advertiser_id")).alias("item"))
    model_order = F.when(F.col("model") == F.lit(schemas.TOP_PRODUCT), 0).otherwise(1)
    vol = recommendation_volume_both(published, as_of, days, n)
    vol_items = [
        F.when(F.col("model") == F.lit(m), F.to_json(F.struct(
            F.col("advertiser_id").alias(FIELD_VOLUME_ID[m]),
            F.col("volume").alias(FIELD_VOLUME_SCORE[m]))))
        for m in schemas.MODELS]
    m2 = vol.select(
        F.lit(SECTION_VOLUME).alias("section"),
        F.row_number().over(Window.orderBy(model_order, F.desc("volume"), F.asc("advertiser_id")))
        .alias("position"),
        F.coalesce(*vol_items).alias("item"))
    m3 = model_union_score(published, n).select(
        F.lit(SECTION_UNION).alias("section"),
        F.row_number().over(Window.orderBy(F.desc("score"), F.asc("advertiser_id"))).alias("position"),
        F.to_json(F.struct(F.col("advertiser_id").alias(FIELD_UNION_ID), "score")).alias("item"))
    return m1.unionByName(m2).unionByName(m3)


def recommendation_churn(published: DataFrame) -> DataFrame:
    """Products kept, added and dropped between an advertiser's ranking of a
    day and its latest earlier one, per model.

    Rerun copies and null products do not count; a day of null products only
    has an empty set.  A day's set holds at most the ranking depth (times the
    reruns), so it travels as one array."""
    days = Window.partitionBy("model", "advertiser_id").orderBy("date")
    sets = (published.groupBy("model", "advertiser_id", "date")
            .agg(F.collect_set("product_id").alias("now"))
            .withColumn("before", F.lag("now").over(days))
            .withColumn("previous_date", F.lag("date").over(days))
            .where(F.col("previous_date").isNotNull()))
    size = lambda c: F.size(c).cast("bigint")
    return sets.select(
        "model", "advertiser_id", "date", "previous_date",
        size(F.array_intersect("now", "before")).alias("kept"),
        size(F.array_except("now", "before")).alias("added"),
        size(F.array_except("before", "now")).alias("dropped"))
