"""Ready-made corpus jobs over a folder of tables.

Each takes ``(spark, folder)``, runs one operator over the whole table it is meant for
and returns one row per document or vector, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adrank.llm import (bpe, language, lengths, lines, mixing, personal, phrases, search, simhash,
                        substrings, toxicity, vectors, whitening)
from adrank.llm.batches import fold, keep, table


def sha256(value: Column | str) -> Column:
    return F.sha2(F.col(value).cast("binary") if isinstance(value, str) else value.cast("binary"), 256)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of encoded document lengths with totals for every context limit."""
    return lengths.length_histogram(bpe.count_tokens(table(spark, folder, "documents").select("text")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; one document in five is held out of training."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.train_languages(docs.where(~held_out))
    return (language.predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded to token ids and decoded again, as digests of both."""
    coded = bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        sha256("decoded").alias("decoded_sha256"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without line runs that occurred earlier in the corpus."""
    return lines.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    found = phrases.contamination(table(spark, folder, "documents").select("doc_id", "text"),
                                  table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model from three quarters of the labelled documents; the rest is held out."""
    learn = fold("doc_id", 4) != 2
    return toxicity.train_toxicity(table(spark, folder, "documents").where(learn),
                                   table(spark, folder, "labels").where(learn))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score; one labelled document in four is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).drop("text")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages of 35 words or more that occur elsewhere too."""
    return (substrings.remove_repeats(table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", sha256("kept").alias("kept_sha256")))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near-duplicate links and group within its label."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of plain matches and all spans found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.train_spans(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        sha256("base_spans").alias("base_sha256"), "spans")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's place on the four principal axes, whitened, a row per axis."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    fitted = whitening.distinct_steps(rows)
    model = whitening.fit_whitening(fitted, components=4)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    places = whitening.whiten(rows, model).select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return places.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                         F.get(explained, F.col("at")).alias("explained"),
                         F.lit(whitening.identity_error(fitted, model)).cast("double").alias("identity_error"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources, in order of name,
    weigh 1, 2, 3, 1, 2, 3 and so on, and none is repeated more than three times."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    docs = keep(table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")), "document-sizes")
    named = mixing.numbered(docs.select("source").distinct(), F.asc_nulls_last("source"))
    mixed = mixing.with_copies(docs, named.select("source", (F.col("nth") % 3 + 1).alias("weight")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
