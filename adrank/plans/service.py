"""Jobs of the recommendation service over the published history tables:
lookups, batch lookups, request validation and statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import as_date
from adrank.operators import serving, stats
from adrank.operators.active import ActiveAdvertisers
from adrank.operators.rankings import as_published, on_days
from adrank.plans import defaults
from adrank.plans.publishing import rankings_of, run_day, run_history
from adrank.sources.logs import LogTables

# Model names a request may carry: the two published ones and one the
# service does not know, to show how such a request is judged.
REQUESTED_MODELS = [schemas.TOP_PRODUCT, schemas.TOP_CTR, "top_views"]


def _published(t: LogTables) -> DataFrame:
    return as_published(t.top_product_df, t.top_ctr_df)


def _lookup_target(t: LogTables, advertiser_id: str | None) -> str:
    if advertiser_id is not None:
        return advertiser_id
    busiest = serving.busiest_advertiser(t.top_product_df)
    if busiest is None:
        raise serving.RequestRejected("the most-viewed history is empty; name an advertiser")
    return busiest


def _history_of(t: LogTables, model: str) -> DataFrame:
    return t.top_product_df if model == schemas.TOP_PRODUCT else t.top_ctr_df


def recommendations_for(spark: SparkSession, tables_dir: str, model: str,
                        advertiser_id: str | None = None,
                        as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Yesterday's ranking under ``model`` for one advertiser (by default the
    one with the most most-viewed history rows)."""
    serving.check_model(model)
    t = LogTables(spark, tables_dir)
    adv = _lookup_target(t, advertiser_id)
    return serving.recommendations(_history_of(t, model), model, adv, as_date(as_of),
                                   ActiveAdvertisers(t.advertisers))


def history_for(spark: SparkSession, tables_dir: str, model: str,
                advertiser_id: str | None = None, as_of: dt.date = defaults.AS_OF,
                days: int = defaults.LOOKBACK_DAYS) -> DataFrame:
    """One advertiser's rankings of the last ``days`` days under ``model``."""
    serving.check_model(model)
    t = LogTables(spark, tables_dir)
    adv = _lookup_target(t, advertiser_id)
    return serving.ranking_history(_history_of(t, model), model, adv, as_date(as_of),
                                   ActiveAdvertisers(t.advertisers), days)


def recommendations_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's most-viewed recommendations for the busiest advertiser."""
    return recommendations_for(spark, tables_dir, schemas.TOP_PRODUCT)


def recommendations_top_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yesterday's CTR-model recommendations for the busiest advertiser."""
    return recommendations_for(spark, tables_dir, schemas.TOP_CTR)


def history_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest advertiser's most-viewed rankings of the last seven days."""
    return history_for(spark, tables_dir, schemas.TOP_PRODUCT)


def history_top_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest advertiser's CTR-model rankings of the last seven days."""
    return history_for(spark, tables_dir, schemas.TOP_CTR)


def recommendations_batch(spark: SparkSession, tables_dir: str,
                          as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Yesterday's recommendations of both models for every listed advertiser."""
    t = LogTables(spark, tables_dir)
    return serving.recommendations_batch(_published(t), ActiveAdvertisers(t.advertisers),
                                         as_date(as_of))


def history_batch(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF,
                  days: int = defaults.LOOKBACK_DAYS) -> DataFrame:
    """Recent history of both models for every listed advertiser, dated."""
    t = LogTables(spark, tables_dir)
    return serving.history_batch(_published(t), ActiveAdvertisers(t.advertisers),
                                 as_date(as_of), days)


def validate_lookup_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of a request for every advertiser seen in the ad log and each
    of the model names in :data:`REQUESTED_MODELS`."""
    t = LogTables(spark, tables_dir)
    requests = serving.requests_for(t.raw("ads_views"), REQUESTED_MODELS)
    return serving.judge_requests(requests, ActiveAdvertisers(t.advertisers))


def advertiser_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each advertiser of the published history, with whether it is listed."""
    t = LogTables(spark, tables_dir)
    return serving.history_advertisers_active(_published(t), ActiveAdvertisers(t.advertisers))


def advertisers_without_recommendations(spark: SparkSession, tables_dir: str,
                                        as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Listed advertisers that neither model ranked yesterday."""
    t = LogTables(spark, tables_dir)
    return serving.advertisers_without_recommendations(
        _published(t), ActiveAdvertisers(t.advertisers), as_date(as_of))


def stats_advertisers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every advertiser either model ever ranked."""
    return stats.ranked_advertisers(_published(LogTables(spark, tables_dir)))


def distinct_ranked_advertisers_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each model, every advertiser it ever ranked."""
    return stats.ranked_advertisers_by_model(_published(LogTables(spark, tables_dir)))


def stats_volume_top_product(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Top 20 advertisers by most-viewed rows of the last seven days."""
    t = LogTables(spark, tables_dir)
    return stats.recommendation_volume(t.top_product_df, as_date(as_of),
                                       defaults.LOOKBACK_DAYS, defaults.TOP_N)


def stats_volume_top_ctr(spark: SparkSession, tables_dir: str,
                         as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Top 20 advertisers by CTR-model rows of the last seven days."""
    t = LogTables(spark, tables_dir)
    return stats.recommendation_volume(t.top_ctr_df, as_date(as_of),
                                       defaults.LOOKBACK_DAYS, defaults.TOP_N)


def stats_volume_both(spark: SparkSession, tables_dir: str,
                      as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """Both volume lists, most-viewed first."""
    return stats.recommendation_volume_both(_published(LogTables(spark, tables_dir)),
                                            as_date(as_of), defaults.LOOKBACK_DAYS, defaults.TOP_N)


def stats_model_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 advertisers by distinct products of both models, summed over days."""
    return stats.model_union_score(_published(LogTables(spark, tables_dir)), defaults.TOP_N)


def stats_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """All statistics as one flat table."""
    return stats.stats_summary(_published(LogTables(spark, tables_dir)), as_date(as_of),
                               defaults.LOOKBACK_DAYS, defaults.TOP_N)


def stats_json(spark: SparkSession, tables_dir: str, as_of: dt.date = defaults.AS_OF) -> DataFrame:
    """The statistics document, one row per list item, in document order."""
    items = stats.stats_document_items(_published(LogTables(spark, tables_dir)), as_date(as_of),
                                       defaults.LOOKBACK_DAYS, defaults.TOP_N)
    return items.orderBy(F.array_position(F.array(*map(F.lit, stats.SECTIONS)), F.col("section")), "position", "item")


def recommendation_rows_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a product per model, advertiser and day, copies included."""
    return stats.recommendation_rows_per_day(_published(LogTables(spark, tables_dir)))


def model_union_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products of both models per advertiser and day."""
    return stats.model_union_products_per_day(_published(LogTables(spark, tables_dir)))


def serve_published_history(spark: SparkSession, tables_dir: str,
                            run_date: dt.date = defaults.SERVE_DATE) -> DataFrame:
    """Run the daily job, then look up every active advertiser's recent
    rankings of both models in the store it published to."""
    t = LogTables(spark, tables_dir)
    history, root = run_history(spark, t, "serve_published_history")
    run_day(spark, t, history, root, run_date)
    return serving.history_batch(history.rows(), ActiveAdvertisers(t.advertisers), as_date(run_date))


def stats_published_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every day of a month to the store, existing rows kept, then
    report the service's statistics from it."""
    t = LogTables(spark, tables_dir)
    history, _ = run_history(spark, t, "stats_published_history")
    first, last = defaults.RANGE_FIRST, defaults.RANGE_LAST
    history.append(rankings_of(on_days(t.product_views, first, last), on_days(t.ads_views, first, last),
                               ActiveAdvertisers(t.advertisers)), run=f"catch-up-{last.isoformat()}")
    return stats.stats_summary(history.rows(), last + dt.timedelta(days=1))


def recommendation_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each advertiser's recommended products changed from one published
    day to the next, per model."""
    return stats.recommendation_churn(_published(LogTables(spark, tables_dir)))
