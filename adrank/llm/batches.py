"""Helpers shared by the corpus operators: text columns computed in bounded
slices, tables kept in the shared folder, bounded samples and size checks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from adrank.session import new_run_folder

# Text handed to Python code at once; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
# Rows of 64 flags each that are sent to all executors to tell which documents to join.
FLAG_ROWS = 1 << 18


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_text_columns(frame: DataFrame, text: str, added: str,
                      prepare: Callable[[], Callable[[list], list]], limit: int = SLICE_BYTES) -> DataFrame:
    """``frame`` with columns computed from its ``text`` column.

    ``added`` is a DDL schema; columns of ``frame`` with those names are replaced.
    ``prepare`` runs once a task and returns the function that turns a list of
    texts (null: None) into one Arrow array or list per added column.  It gets about
    ``limit`` bytes of text at once.
    """
    new = StructType.fromDDL(added)
    frame = frame.drop(*new.names)
    schema = StructType(frame.schema.fields + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch, text, limit):
                values = compute(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(v if isinstance(v, pa.Array) else pa.array(v) for v in values)],
                    names=schema.names)

    return frame.mapInArrow(run, schema)


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    This cuts the lineage, so later steps neither recompute it nor depend on the
    executors that made it, and it gives the planner the table's true size.
    """
    path = new_run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small(frame: DataFrame, rows: int) -> DataFrame:
    """``frame`` marked for broadcast if it has at most ``rows`` rows; beyond that
    it is returned as it is and joins shuffle."""
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame


def join_results(docs: DataFrame, key: str, text: str, found: DataFrame, value: str) -> DataFrame:
    """``docs`` with the column ``value`` of ``found`` (``id``, ``body``, ``value``), which
    has at most one row per document: its key and the hash of its text.

    Only documents that may have a row in ``found`` are shuffled.  They are told by
    ``FLAG_ROWS`` * 64 flags, one for all texts whose hashes end alike, so the more
    documents were found, the more others take part in the join in vain.  ``found`` is the
    small side: each partition of it is hashed and texts are not sorted.  Names begin with
    two underscores, apart from those of ``docs``.
    """
    found = keep(found.select(F.col("id").alias("__id"), F.col("body").alias("__body"), value), "results")
    row = lambda body: F.shiftright(body, 6).bitwiseAND(F.lit(FLAG_ROWS - 1)).alias("__row")
    flag = lambda body: F.expr(f"shiftleft(1L, cast({body} & 63 as int))")
    flags = found.groupBy(row("__body")).agg(F.bit_or(flag("__body")).alias("__flags"))
    hashed = docs.withColumn("__hash", F.xxhash64(text)).withColumn("__row", row("__hash"))
    marked = hashed.join(F.broadcast(flags), "__row", "left")
    maybe = F.coalesce(F.col("__flags").bitwiseAND(flag("__hash")) != 0, F.lit(False))
    matched = marked.where(maybe).join(
        found.hint("shuffle_hash"),
        F.col(key).eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__body")), "left").drop("__id", "__body")
    return matched.unionByName(marked.where(~maybe), allowMissingColumns=True)


def class_sample(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each non-null label, chosen by a hash of the key.

    A label's share of hashes is cut to about twice as many keys as needed before they
    are ranked, so ranking a frequent label stays small; the keys chosen are joined back.
    """
    known = (rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
             .select(key, F.col(label).alias("_label"), F.xxhash64(key).alias("_hash")))
    sizes = known.groupBy("_label").agg(F.count("*").alias("_size"))
    # In doubles: a long would overflow from 2^23 rows of a label on.
    share = F.pmod("_hash", F.lit(1 << 40)).cast("double") * F.col("_size") <= F.lit(float(1 << 40)) * (2 * per_class + 50)
    order = Window.partitionBy("_label").orderBy("_hash", key)
    chosen = (known.join(small(sizes, 10_000), "_label").where(share)
              .withColumn("_nth", F.row_number().over(order))
              .where(F.col("_nth") <= per_class).select(key).distinct())
    return rows.where(F.col(label).isNotNull()).join(F.broadcast(chosen), key, "left_semi")


def fold(key: str, folds: int) -> Column:
    """A key's fold: crc32 of the key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
