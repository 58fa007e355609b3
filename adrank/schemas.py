"""Table schemas, model names and column names shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the two published models; they are also the history table names.
TOP_PRODUCT = "top_product_df"
TOP_CTR = "top_ctr_df"
MODELS = (TOP_PRODUCT, TOP_CTR)

# The score column of each model's history table.
SCORE_COLUMN = {TOP_PRODUCT: "count", TOP_CTR: "ctr"}

PAIR = ("advertiser_id", "product_id")

# Raw logs as captured: every column text except the capture number.
RAW_PRODUCT_VIEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("date", T.StringType()),
])
RAW_ADS_VIEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("date", T.StringType()),
])

# Typed logs: the day parsed to a date.
PRODUCT_VIEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("date", T.DateType()),
])
ADS_VIEWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("date", T.DateType()),
])

ADVERTISER_IDS = T.StructType([T.StructField("advertiser_id", T.StringType())])

TOP_PRODUCT_TABLE = T.StructType([
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("count", T.LongType()),
])
TOP_CTR_TABLE = T.StructType([
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("ctr", T.DoubleType()),
])

# A staged CTR ranking: the published columns plus the counts behind the rate.
RANKED_CTR = T.StructType(TOP_CTR_TABLE.fields + [
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

# Both models in one table: the other model's score column is null.
PUBLISHED = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("count", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
])
PUBLISHED_COLUMNS = tuple(f.name for f in PUBLISHED.fields)
