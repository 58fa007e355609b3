import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import rankings as R
from adrank.operators import reports, serving, stats
from adrank.operators.active import ActiveAdvertisers
from adrank.sources.logs import typed_product_views

from .hand_data import AS_OF, DAY, frames, rows

K = 2


@pytest.fixture(scope="module")
def hand(spark):
    views, ads, ids = frames(spark)
    return views, ads, ActiveAdvertisers(ids)


@pytest.fixture(scope="module")
def history(spark, hand):
    views, ads, active = hand
    top = R.top_products(views, active, K, DAY)
    ctr = R.top_ctr(ads, active, K, DAY).select("advertiser_id", "product_id", "date", "ctr")
    return R.as_published(top, ctr).cache()


def test_filter_keeps_the_day_of_active_advertisers_once(hand):
    views, ads, active = hand
    assert [r.seq for r in R.active_events(views, active, DAY).orderBy("seq").collect()] == [1, 2, 3, 4, 5, 6]
    assert [r.seq for r in R.active_events(ads, active, DAY).orderBy("seq").collect()] == list(range(1, 12))


def test_top_products_ties_to_smaller_id_and_drops_null_product(hand):
    views, _, active = hand
    got = rows(R.top_products(views, active, K, DAY), "advertiser_id", "product_id", "count")
    assert got == [("A", "p1", 1), ("A", "p3", 2), ("B", "p1", 1)]


def test_top_ctr_floors_denominator_and_ties_to_first_seen(hand):
    _, ads, active = hand
    got = rows(R.top_ctr(ads, active, K, DAY), "advertiser_id", "product_id", "ctr")
    assert got == [("A", "p2", 2.0), ("A", "p4", 1.0), ("B", "p1", 0.0), ("B", "p2", 0.0)]


def test_top_ctr_without_order_ties_to_smaller_id(hand):
    _, ads, active = hand
    got = rows(R.top_ctr(ads, active, K, DAY, ties="id"), "advertiser_id", "product_id", "ctr")
    assert got == [("A", "p1", 1.0), ("A", "p2", 2.0), ("B", "p1", 0.0), ("B", "p2", 0.0)]


def test_top_ctr_zero_scores_click_only_zero_and_drops_other_only(hand):
    _, ads, active = hand
    got = rows(R.top_ctr_zero(ads, active, K, DAY), "advertiser_id", "product_id", "ctr")
    assert got == [("A", "p1", 1.0), ("A", "p4", 1.0), ("B", "p1", 0.0)]


def test_daily_visits_has_no_day_or_active_filter(hand):
    views, _, _ = hand
    got = reports.daily_visits(views).collect()
    assert len(got) == 8
    keys = [(r.advertiser_id, r.product_id, r.date) for r in got]
    assert ("A", None, DAY) in keys and ("X", "p1", DAY) in keys
    assert ("A", "p9", dt.date(2024, 5, 1)) in keys and ("A", "p9", dt.date(2024, 5, 3)) in keys


def test_daily_visits_order_puts_nulls_last(hand):
    views, _, _ = hand
    got = [(r.advertiser_id, r.product_id, str(r.date)) for r in reports.daily_visits(views).collect()]
    assert got[:5] == [("A", "p1", "2024-05-02"), ("A", "p2", "2024-05-02"), ("A", "p3", "2024-05-02"),
                       ("A", "p9", "2024-05-01"), ("A", "p9", "2024-05-03")]
    assert got[5] == ("A", None, "2024-05-02")


def test_daily_ctr_third_rule(hand):
    _, ads, _ = hand
    got = rows(reports.daily_ctr(ads), "advertiser_id", "product_id", "ctr")
    assert got == [("A", "p1", 1.0), ("A", "p2", 0.0), ("A", "p3", 0.5), ("A", "p4", 1.0),
                   ("B", "p1", 0.0), ("B", "p2", 0.0), ("X", "p1", 0.0)]


def test_recommendations_and_validation(hand, history):
    _, _, active = hand
    tp = history.where(F.col("model") == schemas.TOP_PRODUCT)
    got = serving.recommendations(tp, schemas.TOP_PRODUCT, "A", AS_OF, active).collect()
    assert [(r.product_id, r.model, r["count"]) for r in got] == [
        ("p3", "top_product_df", 2), ("p1", "top_product_df", 1)]
    assert serving.recommendations(tp, schemas.TOP_PRODUCT, "C", AS_OF, active).count() == 0
    with pytest.raises(ValueError, match="unknown advertiser"):
        serving.recommendations(tp, schemas.TOP_PRODUCT, "X", AS_OF, active)


def test_unknown_model_is_reported_before_unknown_advertiser(hand, history):
    _, _, active = hand
    with pytest.raises(ValueError, match="unknown model"):
        serving.recommendations(history, "top_views", "X", AS_OF, active)


def test_an_id_with_a_quote_is_just_unknown(hand, history):
    _, _, active = hand
    with pytest.raises(ValueError, match="unknown advertiser"):
        serving.recommendations(history, schemas.TOP_PRODUCT, "A' OR '1'='1", AS_OF, active)


def test_statistics(hand, history):
    assert rows(stats.ranked_advertisers(history), "advertiser_id") == [("A",), ("B",)]
    tp = history.where(F.col("model") == schemas.TOP_PRODUCT)
    tc = history.where(F.col("model") == schemas.TOP_CTR)
    assert rows(stats.recommendation_volume(tp, AS_OF), "advertiser_id", "volume") == [("A", 2), ("B", 1)]
    assert rows(stats.recommendation_volume(tc, AS_OF), "advertiser_id", "volume") == [("A", 2), ("B", 2)]
    assert rows(stats.model_union_score(history), "advertiser_id", "score") == [("A", 4), ("B", 2)]


def _dated(spark, day):
    return spark.createDataFrame(
        [(schemas.TOP_PRODUCT, "A", "p1", day, 5, None)], schemas.PUBLISHED)


def test_lookback_is_inclusive_with_no_upper_bound(spark, hand):
    _, _, active = hand
    h = (_dated(spark, dt.date(2024, 4, 25)).unionByName(_dated(spark, dt.date(2024, 4, 26)))
         .unionByName(_dated(spark, dt.date(2024, 5, 3))))
    tp = h.select("advertiser_id", "product_id", "date", "count")
    assert serving.ranking_history(tp, schemas.TOP_PRODUCT, "A", AS_OF, active).count() == 2
    assert rows(stats.recommendation_volume(tp, AS_OF), "advertiser_id", "volume") == [("A", 2)]
    assert stats.ranked_advertisers(h).count() == 1
    assert rows(stats.model_union_score(h), "advertiser_id", "score") == [("A", 3)]


def test_history_lookup_orders_newest_then_best(spark, hand):
    _, _, active = hand
    h = spark.createDataFrame([
        ("A", "p1", dt.date(2024, 5, 1), 0.5), ("A", "p2", dt.date(2024, 5, 2), 0.1),
        ("A", None, dt.date(2024, 5, 2), None), ("A", "p3", dt.date(2024, 5, 2), 0.9)],
        schemas.TOP_CTR_TABLE)
    got = [r.product_id for r in serving.ranking_history(h, schemas.TOP_CTR, "A", AS_OF, active).collect()]
    assert got == [None, "p3", "p2", "p1"]


def test_at_most_k_rows_per_advertiser_and_day(spark):
    # Many ties: every product of every advertiser has the same count.
    raw = spark.range(0, 3000).select(
        F.col("id").alias("seq"), F.concat(F.lit("ADV"), (F.col("id") % 7).cast("string")).alias("advertiser_id"),
        F.concat(F.lit("P"), (F.col("id") % 97).cast("string")).alias("product_id"),
        F.concat(F.lit("2024-05-0"), (F.col("id") % 3 + 1).cast("string")).alias("date"))
    views = typed_product_views(raw)
    ids = spark.createDataFrame([(f"ADV{i}",) for i in range(7)], schemas.ADVERTISER_IDS)
    top = R.top_products(views, ActiveAdvertisers(ids), 20)
    per_group = top.groupBy("advertiser_id", "date").count().collect()
    assert per_group and all(r["count"] == 20 for r in per_group)


def test_results_do_not_depend_on_partitioning(spark, hand):
    views, ads, active = hand
    a = rows(R.top_ctr(ads, active, K, DAY), "advertiser_id", "product_id", "ctr")
    b = rows(R.top_ctr(ads.repartition(7), active, K, DAY), "advertiser_id", "product_id", "ctr")
    c = rows(R.top_ctr(ads.coalesce(1), active, K, DAY), "advertiser_id", "product_id", "ctr")
    assert a == b == c


def test_list_over_the_byte_bound_is_not_broadcast(hand):
    _, _, active = hand
    assert active.small
    assert not ActiveAdvertisers(active.ids, broadcast_max_bytes=3).small


def test_large_list_takes_the_shuffle_path_with_the_same_result(hand):
    views, ads, active = hand
    shuffled = ActiveAdvertisers(active.ids, broadcast_max_ids=1)
    assert not shuffled.small
    assert rows(R.top_products(views, shuffled, K, DAY), "advertiser_id", "product_id", "count") == \
        rows(R.top_products(views, active, K, DAY), "advertiser_id", "product_id", "count")
    assert rows(R.active_events(ads, shuffled, DAY), "seq") == rows(R.active_events(ads, active, DAY), "seq")
