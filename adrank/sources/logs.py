"""Reading the raw logs and the active-advertiser list by column name.

The logs are bound by column *name*, never by position, so a file whose
columns come in another order, or that carries extra columns, reads the
same.  Ids stay exact text: no trimming, no case change, no number parsing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas
from adrank.functions.dates import day_of
from adrank.sources.ingest import read_partitioned


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(folder, name))


def _bind(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_product_views(raw: DataFrame) -> DataFrame:
    """Product views with ``date`` parsed to the day (null date -> null day)."""
    bound = _bind(raw, schemas.RAW_PRODUCT_VIEWS)
    return bound.withColumn("date", day_of("date"))


def typed_ads_views(raw: DataFrame) -> DataFrame:
    """Ad events with ``date`` parsed to the day; ``type`` kept as written."""
    bound = _bind(raw, schemas.RAW_ADS_VIEWS)
    return bound.withColumn("date", day_of("date"))


def advertiser_list(raw: DataFrame) -> DataFrame:
    """The active-advertiser column as exact text; repeats are kept here and
    are harmless to the semi joins that use it."""
    return raw.select(F.col("advertiser_id").cast("string").alias("advertiser_id"))


# What stands before a quote inside a quoted value: Spark's own exports have a
# backslash by default, most other programs double the quote.
BACKSLASH, DOUBLED = "\\", '"'
# For writers of CSV: values may hold line breaks, so one task reads a whole file.
ROWS_PER_FILE = 1_000_000


def csv_text_reader(spark: SparkSession, line_breaks: bool = True, escape: str = BACKSLASH):
    """A reader of headed CSV that keeps every value as text: an unquoted
    empty field is null, a quoted empty one the empty string.

    Values may hold line breaks, so a file is read by one task; with
    ``line_breaks=False`` they may not, and Spark splits large files.
    """
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("nullValue", None).option("emptyValue", "")
            .option("escape", escape).option("multiLine", line_breaks))


def read_csv_text(spark: SparkSession, path: str, columns: list[str],
                  renamed: dict[str, str] | None = None, line_breaks: bool = True,
                  escape: str = BACKSLASH) -> DataFrame:
    """Read a headed CSV with every value as text and bind ``columns`` by name.

    ``renamed`` gives the file's name of a column where it differs.  LF and
    CRLF line ends both work, a header-only file gives no rows and values
    such as ``007`` or ``NA`` stay text.
    """
    df = csv_text_reader(spark, line_breaks, escape).csv(path)
    named = {c: (renamed or {}).get(c, c) for c in columns}
    missing = [c for c in named.values() if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}; found {df.columns}")
    return df.select([F.col(f"`{name}`").cast("string").alias(c) for c, name in named.items()])


def read_advertiser_csv(spark: SparkSession, path: str) -> DataFrame:
    """The active-advertiser list exported as a headed one-column CSV."""
    return read_csv_text(spark, path, ["advertiser_id"])


def distinct_advertisers(raw: DataFrame) -> DataFrame:
    """Each listed id once, compared exactly ('ABC' and 'abc' are two ids)."""
    return advertiser_list(raw).where(F.col("advertiser_id").isNotNull()).distinct()


class LogTables:
    """The five tables of the application, read lazily from one folder.

    ``product_views`` and ``ads_views`` come back typed (day parsed), the
    advertiser list as exact text and the two history tables as stored.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def product_views(self) -> DataFrame:
        return typed_product_views(self.raw("product_views"))

    @property
    def ads_views(self) -> DataFrame:
        return typed_ads_views(self.raw("ads_views"))

    @property
    def advertisers(self) -> DataFrame:
        return advertiser_list(self.raw("advertiser_ids"))

    @property
    def top_product_df(self) -> DataFrame:
        return _bind(self.raw(schemas.TOP_PRODUCT), schemas.TOP_PRODUCT_TABLE)

    @property
    def top_ctr_df(self) -> DataFrame:
        return _bind(self.raw(schemas.TOP_CTR), schemas.TOP_CTR_TABLE)


class CsvLogs(LogTables):
    """The logs and the advertiser list from headed CSV, ``<folder>/<name>.csv``.

    ``renamed`` maps a table's name to the file's names of its columns where
    they differ, such as ``{"ads_views": {"date": "dates"}}``.  Quotes inside
    quoted values are doubled unless ``escape`` says otherwise.  Large files are read by
    several tasks, unless ``line_breaks`` says that values may hold line breaks.
    """

    COLUMNS = {"product_views": schemas.RAW_PRODUCT_VIEWS, "ads_views": schemas.RAW_ADS_VIEWS,
               "advertiser_ids": schemas.ADVERTISER_IDS, schemas.TOP_PRODUCT: schemas.TOP_PRODUCT_TABLE,
               schemas.TOP_CTR: schemas.TOP_CTR_TABLE}

    def __init__(self, spark: SparkSession, folder: str,
                 renamed: dict[str, dict[str, str]] | None = None, line_breaks: bool = False,
                 escape: str = DOUBLED):
        super().__init__(spark, folder)
        self.renamed = renamed or {}
        self.line_breaks = line_breaks
        self.escape = escape

    def raw(self, name: str) -> DataFrame:
        path = posixpath.join(self.folder.rstrip("/"), f"{name}.csv")
        return read_csv_text(self.spark, path, self.COLUMNS[name].fieldNames(),
                             self.renamed.get(name), self.line_breaks, self.escape)


class IngestedLogs(LogTables):
    """The same tables, with both logs read from day-partitioned copies made
    by :func:`adrank.sources.ingest.write_partitioned`: a filter on ``date``
    then lists and reads only the matching day folders."""

    def __init__(self, spark: SparkSession, folder: str, product_views_path: str,
                 ads_views_path: str):
        super().__init__(spark, folder)
        self.product_views_path = product_views_path
        self.ads_views_path = ads_views_path

    @property
    def product_views(self) -> DataFrame:
        return read_partitioned(self.spark, self.product_views_path, schemas.PRODUCT_VIEWS)

    @property
    def ads_views(self) -> DataFrame:
        return read_partitioned(self.spark, self.ads_views_path, schemas.ADS_VIEWS)


def read_ads_views_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ad-event log from a headed CSV export, bound by name and typed."""
    return typed_ads_views(read_csv_text(spark, path, schemas.RAW_ADS_VIEWS.fieldNames()))


def read_product_views_csv(spark: SparkSession, path: str) -> DataFrame:
    """The product-view log from a headed CSV export, bound by name and typed."""
    return typed_product_views(read_csv_text(spark, path, schemas.RAW_PRODUCT_VIEWS.fieldNames()))
