"""Mixes sources to target weights by repeating their documents.

Tokens are summed per source, each source gets a repetition rate, and every document is
taken floor(rate) times plus once more with a probability equal to the rate's fraction.
That draw comes from a hash of the document's key, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adrank.llm.batches import keep, small


def numbered(rows: DataFrame, order: Column, name: str = "nth") -> DataFrame:
    """``rows`` numbered from 0 in ``order``, without one task that sees them all: ranges
    are numbered by themselves and start where the ranges before them end."""
    ranged = keep(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = (ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_range").orderBy(order)
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.row_number().over(within) - 1).drop("_range", "_start"))


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``: each source's part of all tokens.

    Targets are in proportion to the weights, but at most ``most`` times the source's
    size; what is above goes to the others by weight, until none is above.  Sources without
    a positive weight get nothing.  The sources stay in their table; only sums leave it.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * F.lit(float(most))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, full = None, 0
    while True:
        above = limit < weight * F.lit(level) if level is not None else F.lit(False)
        row = sizes.agg(F.count_if(above).alias("full"), F.sum(F.when(above, limit).otherwise(0.0)).alias("used"),
                        F.sum(F.when(above, 0.0).otherwise(weight)).alias("weights")).first()
        if level is not None and row["full"] == full or not row["weights"]:
            break
        level, full = (total - row["used"]) / row["weights"], row["full"]
    return sizes.withColumn("target", F.least(limit, weight * F.lit(level or 0.0)))


def with_copies(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source",
                size: str = "size", most: float = 3.0, seed: int = 42) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    ``weights`` holds ``source, weight``, a row per source; a null source is a source of its
    own.  A null size counts as 0.  Existing columns of the three names are replaced.
    Repeated rows share one draw, and so do documents of one source that have no key and
    equal sizes.  An empty table stays empty.
    """
    docs = docs.drop("source_size", "target", "copies")
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("source_size")).alias("s")
    known = sizes.join(weights.select(F.col("source").alias("_source"), "weight"),
                       F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    targets = source_targets(keep(known, "source-sizes"), most).select(
        F.col("source").alias("__source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), key, source, size), F.lit(1 << 52)) / F.lit(float(1 << 52))
    joined = docs.join(small(targets, 100_000), F.col(source).eqNullSafe(F.col("__source")), "left")
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")).drop("__source")


def mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as :func:`with_copies` says."""
    counted = with_copies(docs, weights, **options)
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return counted.select(*docs.columns, times.alias("__copy")).drop("__copy")
