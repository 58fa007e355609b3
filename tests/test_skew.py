"""A hot advertiser holding a third of all rows ranks the same as a brute
force, whether the list is broadcast or joined by shuffle."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from adrank import schemas
from adrank.operators import rankings as R
from adrank.operators.active import ActiveAdvertisers
from adrank.sources.logs import typed_ads_views

N = 240_000

BRUTE_FORCE = """
WITH c AS (
  SELECT advertiser_id, product_id, CAST(substr(date, 1, 10) AS DATE) AS date,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(*) FILTER (WHERE type = 'impression') AS impressions, min(seq) AS first_seq
  FROM ads WHERE product_id IS NOT NULL AND advertiser_id IN ('HOT', 'A1', 'A2') GROUP BY 1, 2, 3)
SELECT advertiser_id, product_id, date, CAST(clicks AS DOUBLE) / greatest(impressions, 1) AS ctr
FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id, date
        ORDER BY CAST(clicks AS DOUBLE) / greatest(impressions, 1) DESC, first_seq, product_id) AS rn FROM c)
WHERE rn <= 20
"""


@pytest.fixture(scope="module")
def skewed(spark):
    i = F.col("id")
    hot = (i % 3) == 0
    raw = spark.range(0, N).select(
        i.alias("seq"),
        F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("A"), (i % 97).cast("string"))).alias("advertiser_id"),
        F.when((i % 1009) == 0, F.lit(None)).otherwise(
            F.concat(F.lit("P"), (F.hash(i) % 5000).cast("string"))).alias("product_id"),
        F.when((F.hash(i, F.lit(7)) % 5) == 0, F.lit("click")).otherwise(F.lit("impression")).alias("type"),
        F.concat(F.lit("2024-05-0"), (i % 2 + 1).cast("string")).alias("date"))
    return raw.repartition(8).cache()


@pytest.mark.parametrize("bound", [2_000_000, 1])
def test_hot_advertiser_ranks_like_brute_force(spark, skewed, bound):
    ids = spark.createDataFrame([("HOT",), ("A1",), ("A2",)], schemas.ADVERTISER_IDS)
    got = R.top_ctr(typed_ads_views(skewed), ActiveAdvertisers(ids, broadcast_max_ids=bound), 20)
    got_rows = sorted((r.advertiser_id, r.product_id, str(r.date), r.ctr) for r in got.collect())
    ads = skewed.toPandas()
    expected = sorted((a, p, str(d.date() if hasattr(d, "date") else d), c)
                      for a, p, d, c in duckdb.query_df(ads, "ads", BRUTE_FORCE).fetchall())
    assert got_rows == expected
    assert len([r for r in got_rows if r[0] == "HOT"]) == 40
