"""Rankings on random small logs equal a brute-force computation in plain
Python, and empty input gives an empty, typed result."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adrank import schemas
from adrank.operators import rankings as R
from adrank.operators.active import ActiveAdvertisers
from adrank.sources.logs import typed_ads_views

ADVERTISERS = ["A", "B", "a", None]
PRODUCTS = ["p1", "p2", "p3", "P1", "p1 ", None]
TYPES = ["click", "impression", "Click", "impression ", "", "other", None]
DATES = ["2024-05-01", "2024-05-02 10:00:00", "2024-05-02", None]

events = st.lists(st.tuples(st.sampled_from(ADVERTISERS), st.sampled_from(PRODUCTS),
                            st.sampled_from(TYPES), st.sampled_from(DATES)), max_size=60)


def brute_force(rows, listed, k, rule, ties):
    pairs = {}
    for seq, adv, prod, typ, date in rows:
        if date is None or prod is None or adv not in listed:
            continue
        key = (adv, prod, dt.date.fromisoformat(date[:10]))
        c, i, n, first = pairs.get(key, (0, 0, 0, seq))
        pairs[key] = (c + (typ == "click"), i + (typ == "impression"), n + 1, min(first, seq))
    out = []
    groups = {}
    for (adv, prod, day), (c, i, n, first) in pairs.items():
        if rule == "floor":
            rate = c / max(i, 1)
        else:
            if c + i == 0:
                continue
            rate = c / i if i > 0 else 0.0
        groups.setdefault((adv, day), []).append((rate, first, prod))
    for (adv, day), items in groups.items():
        if ties == "seq":
            items.sort(key=lambda x: (-x[0], x[1], x[2]))
        else:
            items.sort(key=lambda x: (-x[0], x[2]))
        out += [(adv, prod, day, rate) for rate, _, prod in items[:k]]
    return sorted(out)


@pytest.mark.parametrize("rule,ties", [("floor", "seq"), ("floor", "id"), ("zero", "id")])
@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, k=st.integers(min_value=1, max_value=3))
def test_ctr_rankings_equal_brute_force(spark, rows, k, rule, ties):
    numbered = [(seq,) + r for seq, r in enumerate(rows)]
    ads = typed_ads_views(spark.createDataFrame(numbered, schemas.RAW_ADS_VIEWS))
    listed = ["A", "a"]
    active = ActiveAdvertisers(spark.createDataFrame([(x,) for x in listed + ["A"]], schemas.ADVERTISER_IDS))
    if rule == "floor":
        got = R.top_ctr(ads, active, k, ties=ties)
    else:
        got = R.top_ctr_zero(ads, active, k)
    got_rows = sorted((r.advertiser_id, r.product_id, r.date, r.ctr) for r in got.collect())
    assert got_rows == brute_force(numbered, set(listed), k, rule, ties)


def test_empty_input_gives_empty_typed_results(spark):
    empty_ads = typed_ads_views(spark.createDataFrame([], schemas.RAW_ADS_VIEWS))
    empty_views = empty_ads.drop("type")
    active = ActiveAdvertisers(spark.createDataFrame([], schemas.ADVERTISER_IDS))
    top = R.top_products(empty_views, active)
    assert top.count() == 0
    assert [f.dataType.simpleString() for f in top.schema.fields] == ["string", "string", "date", "bigint"]
    ctr = R.top_ctr(empty_ads, active)
    assert ctr.count() == 0 and ctr.columns == ["advertiser_id", "product_id", "date", "ctr", "impressions", "clicks"]
