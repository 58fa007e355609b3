"""Exact histogram of encoded lengths, and what it answers for context limits.

Documents are aggregated by their number of tokens; suffix sums over that small
histogram give, for every length, how many documents and tokens lie at or above it
and how many tokens remain if each document is cut there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from adrank.llm.batches import keep

# Lengths are summed in blocks, so that no task orders the whole histogram.
BLOCK = 1024


def length_histogram(docs: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length.

    ``n_tokens``, ``n_docs`` (documents of exactly that length), ``docs_at_least``,
    ``tokens_at_least``, ``docs_up_to``, ``quantile`` (share of documents up to that
    length) and ``truncated_tokens`` (tokens left if every document is cut to that
    length).  Null lengths count as 0; repeated rows count each; an empty table has
    no rows.
    """
    # Written first: texts are encoded once, though the counts are used twice.
    counts = (keep(docs.select(F.coalesce(F.col(length), F.lit(0)).cast("long").alias("n_tokens"))
                   .groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "length-counts")
              .withColumn("_block", F.floor(F.col("n_tokens") / BLOCK)))
    tokens = F.col("n_tokens") * F.col("n_docs")
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    above = (counts.groupBy("_block")
             .agg(F.sum("n_docs").alias("_docs"), F.sum(tokens).alias("_tokens"))
             .select("_block",
                     F.coalesce(F.sum("_docs").over(later), F.lit(0)).alias("_docs_above"),
                     F.coalesce(F.sum("_tokens").over(later), F.lit(0)).alias("_tokens_above"),
                     F.sum("_docs").over(Window.partitionBy()).alias("_all_docs"),
                     F.sum("_tokens").over(Window.partitionBy()).alias("_all_tokens")))
    suffix = (Window.partitionBy("_block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = (counts.join(above, "_block")
              .withColumn("docs_at_least", F.sum("n_docs").over(suffix) + F.col("_docs_above"))
              .withColumn("tokens_at_least", F.sum(tokens).over(suffix) + F.col("_tokens_above")))
    up_to = F.col("_all_docs") - F.col("docs_at_least") + F.col("n_docs")
    return summed.select(
        "n_tokens", "n_docs", "docs_at_least", "tokens_at_least", up_to.alias("docs_up_to"),
        (up_to / F.col("_all_docs")).alias("quantile"),
        (F.col("_all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least"))
        .alias("truncated_tokens"))


def tokens_within(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: tokens that remain if every document is cut to ``limit`` tokens, and
    how many documents are cut.  The next longer length in the histogram answers it."""
    longer = F.col("n_tokens") > limit
    kept = F.sum(F.when(longer, F.lit(limit)).otherwise(F.col("n_tokens")) * F.col("n_docs"))
    return histogram.agg(F.coalesce(kept, F.lit(0)).alias("tokens"),
                         F.coalesce(F.sum(F.when(longer, F.col("n_docs"))), F.lit(0)).alias("docs_cut"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row: the shortest length that at least ``share`` of the documents do not exceed."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))
