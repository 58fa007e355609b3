"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str | None = None) -> DataFrame:
    """At most ``k`` rows per ``group``, the first ones by ``order``.

    ``order`` must end in a unique key so that ties never extend the list and
    the kept rows do not depend on partitioning.  Spark plans this as a
    partial group limit before the shuffle and a final one after it, so a hot
    group ships at most ``k`` rows per map task.
    """
    rank = rank_col or "_rank"
    ranked = df.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    kept = ranked.where(F.col(rank) <= k)
    return kept if rank_col else kept.drop(rank)
