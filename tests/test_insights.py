"""Trends and model quality on small made-up logs with known answers."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import quality, trends
from adrank.operators.active import ActiveAdvertisers

D = dt.date(2024, 5, 1)


def later(n: int) -> dt.date:
    return D + dt.timedelta(days=n)


@pytest.fixture
def active(spark):
    return ActiveAdvertisers(spark.createDataFrame([("A",), ("A",), ("B",)], schemas.ADVERTISER_IDS))


def rank_overlap(a: list, b: list, p: float = 0.9) -> float:
    """Extrapolated rank-biased overlap, term by term."""
    s, l = sorted((len(a), len(b)))
    x = lambda d: len(set(a[:d]) & set(b[:d]))
    total = sum(x(d) / d * p**d for d in range(1, l + 1)) + sum(x(s) * (d - s) / (s * d) * p**d for d in range(s + 1, l + 1))
    return (1 - p) / p * total + ((x(l) - x(s)) / l + x(s) / s) * p**l


def test_agreement_of_rankings_of_any_length(spark):
    draw = random.Random(5)
    pairs = [("abcd", "abcd"), ("abc", "xyz"), ("a", "cba"), ("abcdefgh", "ha")]
    pairs += [tuple("".join(draw.sample("abcdefghij", draw.randint(1, 10))) for _ in "xy") for _ in range(30)]
    rows = []
    for n, (one, two) in enumerate(pairs):
        rows += [(schemas.TOP_PRODUCT, "A", p, later(n), 100 - i, None) for i, p in enumerate(one)]
        rows += [(schemas.TOP_CTR, "A", p, later(n), None, 1 / (i + 1)) for i, p in enumerate(two)] * 2
    rows += [(schemas.TOP_CTR, "A", None, later(99), None, None), (schemas.TOP_PRODUCT, "A", "a", later(99), 1, None)]
    got = {r.date: r for r in quality.model_agreement(spark.createDataFrame(rows, schemas.PUBLISHED)).collect()}
    assert len(got) == len(pairs)
    for n, (one, two) in enumerate(pairs):
        assert got[later(n)].common == len(set(one) & set(two))
        assert got[later(n)].agreement == pytest.approx(rank_overlap(one, two))
    assert got[later(0)].agreement == pytest.approx(1) and got[later(1)].agreement == 0


def test_two_clicks_without_impressions_no_longer_win(spark, active):
    events = [("A", "steady", "impression")] * 200 + [("A", "steady", "click")] * 60 + [("A", "lucky", "click")] * 2
    events += [("A", "poor", "impression")] * 200 + [("A", "poor", "click")] * 2 + [("A", None, "click")] * 9
    events += [("B", "p", "click")] * 3 + [("C", "p", "impression")]
    got = {(r.advertiser_id, r.product_id): r for r in quality.smoothed_ctr(
        spark.createDataFrame(events, "advertiser_id string, product_id string, type string"), active).collect()}
    assert got["A", "steady"].score > got["A", "lucky"].score == round(62 / 400, 9) > got["A", "poor"].score
    assert got["B", "p"].score == 0 and len(got) == 4


def outcomes(spark, days: int):
    draw = random.Random(9)
    rows = []
    for n in range(days):
        for advertiser, lead in (("A", 0), ("B", 30)):
            for model, extra in ((schemas.TOP_PRODUCT, 0), (schemas.TOP_CTR, lead)):
                rows.append((later(n), advertiser, model, draw.randint(50, 150), draw.randint(0, 12) + extra))
    return spark.createDataFrame(rows, "date date, advertiser_id string, model string, impressions long, clicks long"), rows


def test_confidence_limits_equal_a_plain_bootstrap(spark):
    frame, rows = outcomes(spark, 20)
    found = quality.backtest_confidence(frame)
    got = {r.advertiser_id: r for r in found.collect()}
    draws = np.random.default_rng(1).poisson(1, (200_000, 20))
    for advertiser in ("A", "B", None):
        sums = {m: np.array([[sum(r[k] for r in rows if r[0] == later(n) and r[2] == m and advertiser in (None, r[1]))
                              for k in (3, 4)] for n in range(20)]) for m in schemas.MODELS}
        rates = {m: (draws @ s)[:, 1] / np.maximum((draws @ s)[:, 0], 1) for m, s in sums.items()}
        low, less, more, high = np.quantile(rates[schemas.TOP_CTR] - rates[schemas.TOP_PRODUCT], [0.01, 0.04, 0.96, 0.99])
        assert low <= got[advertiser].low <= less and more <= got[advertiser].high <= high
        assert got[advertiser].days == 20
    assert got["B"].better == schemas.TOP_CTR and got["A"].better is None
    assert {r.advertiser_id: r for r in quality.backtest_confidence(frame.repartition(7)).collect()} == got


def test_confidence_repeats_dates_after_the_shuffle(spark):
    frame, _ = outcomes(spark, 5)
    plan = quality.backtest_confidence(frame)._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert "Generate explode" not in plan and "draw" not in plan


def test_products_trend_like_running_averages_with_gaps(spark, active):
    draw = random.Random(4)
    seen = {(p, n): draw.randint(1, 30) for p in "abcdef" for n in range(40) if draw.random() < 0.3} | {("z", 39): 1, ("z", 0): 1}
    rows = [("A", p, later(n)) for (p, n), views in seen.items() for _ in range(views)] + [("C", "x", later(41)), ("A", None, later(0))]
    got = trends.trending_products(spark.createDataFrame(rows, "advertiser_id string, product_id string, date date"), active, k=3)
    expected, levels = set(), {p: (0.0, 0.0) for p, _ in seen}
    for n in range(42):
        levels = {p: (f + (seen.get((p, n), 0) - f) / 2, s + (seen.get((p, n), 0) - s) / 8) for p, (f, s) in levels.items()}
        scores = {p: float(Decimal(repr(f - s)).quantize(Decimal("1e-9"), ROUND_HALF_UP)) for p, (f, s) in levels.items()}
        best = sorted((-score, p) for p, score in scores.items() if score > 0)[:3]
        expected |= {("A", p, later(n), seen.get((p, n), 0), -score) for score, p in best}
    assert {tuple(r) for r in got.collect()} == expected


def test_lasting_shifts_raise_alarms_and_busy_days_do_not(spark):
    n, day = F.col("id"), F.lit(D)
    # Three advertisers share the log; the last ten days are busy for all, and "gone" stops after day 12.
    events = spark.range(60_000).select(
        F.lit("ads_views").alias("log"), F.element_at(F.array(*map(F.lit, ["one", "two", "gone"])), (n % 3 + 1).cast("int")).alias("advertiser_id"),
        F.date_add(day, F.when(n % 7 < 2, F.hash(n) % 20 + 20).otherwise(F.hash(n) % 30 + 30).cast("int") % 30).alias("date"))
    events = events.where((F.col("advertiser_id") != "gone") | (F.col("date") <= later(12)))
    got = {r.advertiser_id: r for r in trends.volume_shifts(events).collect()}
    assert got["gone"].alarm and got["gone"].date == later(12) and got["gone"].after == 0
    steady = {r.advertiser_id: r for r in trends.volume_shifts(events.where("advertiser_id != 'gone'")).collect()}
    assert not any(r.alarm for r in steady.values()) and len(steady) == 2
    alone = trends.volume_shifts(events.where("advertiser_id = 'one'")).first()
    assert alone.distance == 0 and alone.date == events.where("advertiser_id = 'one'").agg(F.min("date")).first()[0]


def test_forecast_ignores_later_rows_and_counts_missing_days(spark, active):
    rows = [("A", later(n)) for n in (0, 7, 14)] * 3 + [("A", later(20)), ("A", later(21)), ("B", later(25)), ("C", later(3))]
    got = {(r.advertiser_id, r.date): r.events for r in trends.forecast_events(
        spark.createDataFrame(rows, "advertiser_id string, date date"), active, last=later(20)).collect()}
    assert got == {("A", later(21 + i)): {0: 3.0, 6: 1 / 3}.get(i, 0.0) for i in range(7)}
