"""CSV sinks: a latest-ranking snapshot, an append-only history and sorted
report exports.

Text is written exactly: leading and trailing spaces are kept (Spark trims
them by default when writing CSV), a null is an empty field and an empty
string a quoted one.  Dates are ``yyyy-MM-dd``.  Every part file carries the
header, which the reader skips per file, so appended runs read back as one
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.sources.logs import DOUBLED, ROWS_PER_FILE, read_csv_text

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "escape": DOUBLED,
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}


def _writer(df: DataFrame, mode: str):
    return df.write.mode(mode).options(**_WRITE_OPTIONS)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with ``df``."""
    _writer(df, "overwrite").csv(path)


def append_history(df: DataFrame, path: str) -> None:
    """Add ``df`` to the CSV history at ``path``, creating it (with its
    header) on the first run; earlier rows are never rewritten."""
    _writer(df, "append").csv(path)


def export_sorted(df: DataFrame, path: str, header: list[str], order: list) -> None:
    """Write ``df`` sorted by ``order`` under the column names ``header``.

    The sort range-partitions the rows, so part files in name order hold
    consecutive key ranges, each sorted: reading them in name order gives
    the sorted report without any task holding all of it.
    """
    if len(header) != len(df.columns):
        raise ValueError(f"header {header} does not fit columns {df.columns}")
    _writer(df.orderBy(*order).toDF(*header), "overwrite").csv(path)


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV written by this module, binding columns by name."""
    text = read_csv_text(spark, path, [f.name for f in schema.fields], escape=DOUBLED)
    return text.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
