"""Prepares the documents of a tables folder for language-model training.

Each stage takes all documents that the one before it kept, is written to the shared
folder and read again.  All stages but the last return the columns of ``documents``.
Each stage turns an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adrank.llm import bpe, lines, phrases, queries, simhash, toxicity
from adrank.llm.batches import keep, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from the folder's labels.

    Null and empty texts stay; repeated rows are judged alike.
    """
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without line runs that occurred earlier; ``n_chars`` follows the text.

    A null text stays null; repeated rows are one document and are cut alike.
    """
    cut = lines.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                          .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group, the one with the smallest id.

    Null and empty texts are alike, so one of them stays; repeated rows of a kept id stay.
    """
    groups = simhash.near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty stands in a benchmark passage.

    Null and empty texts stay; repeated rows are judged alike.
    """
    found = phrases.contamination(docs, table(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as token ids, with a check that they decode to the text.

    A null text has no tokens; repeated rows each get a row.
    """
    coded = bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"))
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
