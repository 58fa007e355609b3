"""Database sources and sinks over JDBC.

Reads split a table on a numeric or date column so that every executor
reads its own range.  Publishing loads both rankings into staging tables
in parallel, then moves them into the two history tables inside one
database transaction, so the history tables change together or not at all
(a plain ``DataFrame.write.jdbc`` commits per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank import schemas


def read_table_parallel(spark: SparkSession, url: str, table: str, column: str,
                        lower, upper, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` ranges of ``column`` between
    ``lower`` and ``upper`` (rows outside still land in the end ranges)."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_history(spark: SparkSession, url: str, model: str, first_day, last_day,
                 partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """One model's history table, split by ``date``."""
    df = read_table_parallel(spark, url, model, "date", first_day, last_day, partitions, properties)
    score = schemas.SCORE_COLUMN[model]
    return df.select("advertiser_id", "product_id", F.col("date").cast("date"), score)


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run ``statements`` in one transaction on a driver-side connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def publish(spark: SparkSession, url: str, top_products_df: DataFrame, top_ctr_df: DataFrame,
            properties: dict | None = None, staging_suffix: str = "_staging",
            batch_size: int = 10_000) -> None:
    """Append both rankings to the ``top_product_df`` and ``top_ctr_df``
    tables in one transaction.  Table names are fixed identifiers; values
    travel as bound rows, never as query text."""
    props = dict(properties or {})
    moves = []
    for model, df in ((schemas.TOP_PRODUCT, top_products_df), (schemas.TOP_CTR, top_ctr_df)):
        score = schemas.SCORE_COLUMN[model]
        staging = model + staging_suffix
        (df.select("advertiser_id", "product_id", "date", score).write.format("jdbc")
         .option("url", url).option("dbtable", staging).option("batchsize", batch_size)
         .option("truncate", "true").options(**props).mode("overwrite").save())
        cols = f"advertiser_id, product_id, date, {score}"
        moves.append(f"INSERT INTO {model} ({cols}) SELECT {cols} FROM {staging}")
    _execute(spark, url, props, moves)
