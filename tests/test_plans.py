"""The physical plans are the ones wanted at scale: no Python in the hot
path, broadcast only for a checked list, partial top-k before the shuffle,
pruned scans."""

import datetime as dt

from adrank.operators import rankings as R
from adrank.operators.active import ActiveAdvertisers
from adrank.sources.logs import LogTables

from .conftest import data_dir

DAY = dt.date(2024, 5, 15)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables(spark):
    return LogTables(spark, data_dir("sf0.01"))


def test_rankings_plan_partial_top_k_and_no_python(spark):
    t = tables(spark)
    active = ActiveAdvertisers(t.advertisers)
    for df in (R.top_products(t.product_views, active, 20, DAY), R.top_ctr(t.ads_views, active, 20, DAY)):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan
        assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_large_list_joins_the_aggregate_by_shuffle(spark):
    t = tables(spark)
    big = ActiveAdvertisers(t.advertisers, broadcast_max_ids=1)
    # Make the planner see the list as large too, as it would at scale.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(R.top_products(t.product_views, big, 20, DAY))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in plan and "SortMergeJoin" in plan
    # The join sits above the aggregate: per-pair totals travel, not raw rows.
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")


def test_scans_read_only_needed_columns(spark):
    t = tables(spark)
    plan = t.product_views.select("advertiser_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<advertiser_id:string>" in plan or "struct<advertiser_id:string>" in plan
