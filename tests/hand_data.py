"""Small hand-made logs and history with known rankings (k = 2, data day
2024-05-02, lookups as of 2024-05-03)."""

import datetime as dt

from adrank import schemas
from adrank.sources.logs import typed_ads_views, typed_product_views

DAY = dt.date(2024, 5, 2)
AS_OF = dt.date(2024, 5, 3)

ADVERTISERS = [("A",), ("A",), ("B",), ("C",)]

PRODUCT_VIEWS = [
    (1, "A", "p3", "2024-05-02"),
    (2, "A", "p3", "2024-05-02 23:59:59"),
    (3, "A", "p2", "2024-05-02"),
    (4, "A", "p1", "2024-05-02"),
    (5, "A", None, "2024-05-02"),
    (6, "B", "p1", "2024-05-02"),
    (7, "X", "p1", "2024-05-02"),
    (8, "A", "p9", "2024-05-01"),
    (9, "A", "p9", "2024-05-03"),
]

ADS_VIEWS = [
    (1, "A", "p4", "impression", "2024-05-02"),
    (2, "A", "p4", "click", "2024-05-02"),
    (3, "A", "p2", "click", "2024-05-02"),
    (4, "A", "p2", "click", "2024-05-02"),
    (5, "A", "p1", "impression", "2024-05-02"),
    (6, "A", "p1", "click", "2024-05-02"),
    (7, "A", "p3", "impression", "2024-05-02"),
    (8, "A", "p3", "impression", "2024-05-02"),
    (9, "A", "p3", "click", "2024-05-02"),
    (10, "B", "p1", "impression", "2024-05-02"),
    (11, "B", "p2", "other", "2024-05-02"),
    (12, "X", "p1", "click", "2024-05-02"),
]


def frames(spark):
    views = typed_product_views(spark.createDataFrame(PRODUCT_VIEWS, schemas.RAW_PRODUCT_VIEWS))
    ads = typed_ads_views(spark.createDataFrame(ADS_VIEWS, schemas.RAW_ADS_VIEWS))
    ids = spark.createDataFrame(ADVERTISERS, schemas.ADVERTISER_IDS)
    return views, ads, ids


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
