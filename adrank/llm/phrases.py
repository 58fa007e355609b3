"""Benchmark decontamination with a positional inverted index.

The index stores, for a term, every document and word position it occurs at.  A phrase
is looked up by its rarest terms: each posting less the term's offset in the phrase says
where the phrase would begin, and the lists are intersected on that.  Beginnings that
agree exactly are exact candidates, which are confirmed against the document's words;
beginnings within a few words of each other are proximity matches.  Only postings of the
terms that some phrase is looked up by are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adrank.llm.batches import join_results, keep, small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms by which a phrase is looked up.
RAREST = 3
# Rows up to which a table of benchmark terms or windows is sent to all executors.
BROADCAST_ROWS = 200_000


def words(text: str | Column) -> Column:
    """The words of a text: runs of 0-9, a-z and all characters above ASCII, A-Z lower-cased."""
    text = F.col(text) if isinstance(text, str) else text
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrase_windows(items: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """``phrase, items``: every distinct run of ``length`` words of an item, or all words
    of a shorter one, with the items that hold it."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return (items.select(F.col(key).cast("string").alias("item"), words(text).alias("w")).where("size(w) > 0")
            .select("item", "w", F.explode(starts).alias("at"))
            .select("item", F.slice("w", F.col("at"), length).alias("phrase"))
            .groupBy("phrase").agg(F.sort_array(F.collect_set("item")).alias("items"))
            .withColumn("window", F.xxhash64("phrase")))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, id, body, position`` of every occurrence of the ``terms``."""
    return (docs.select("id", "body", F.posexplode(words("text")).alias("position", "term"))
            .join(small(terms, BROADCAST_ROWS), "term"))


def rarest_terms(docs: DataFrame, windows: DataFrame, rarest: int = RAREST) -> DataFrame:
    """``window, term, offset, nth, terms``: each window's rarest distinct terms, their first
    offset in it, and how many there are.  Terms that no document holds come first, so such
    windows find nothing."""
    placed = (windows.select("window", F.posexplode("phrase").alias("offset", "term"))
              .groupBy("window", "term").agg(F.min("offset").alias("offset")))
    counts = (docs.select(F.explode(words("text")).alias("term"))
              .join(small(placed.select("term").distinct(), BROADCAST_ROWS), "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    order = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "term")
    return (placed.join(counts, "term", "left").withColumn("nth", F.row_number().over(order) - 1)
            .where(F.col("nth") < rarest)
            .withColumn("terms", F.count("*").over(Window.partitionBy("window")))
            .select("window", "term", "offset", "nth", "terms"))


def aligned(docs: DataFrame, lookup: DataFrame, slop: int = 0) -> DataFrame:
    """``id, body, window, start``: where all of a window's rarest terms stand as in the
    window, give or take ``slop`` words between them."""
    found = (postings(docs, lookup.select("term").distinct()).join(small(lookup, BROADCAST_ROWS), "term")
             .select("id", "body", "window", "nth", "terms", (F.col("position") - F.col("offset")).alias("start")))
    if slop == 0:
        return (found.groupBy("id", "body", "window", "start", "terms").agg(F.countDistinct("nth").alias("n"))
                .where("n = terms and start >= 0").select("id", "body", "window", "start"))
    near = Window.partitionBy("id", "body", "window").orderBy("start").rangeBetween(0, slop)
    met = F.bit_count(F.bit_or(F.expr("shiftleft(1L, nth)")).over(near))
    return found.withColumn("met", met).where("met = terms").select("id", "body", "window", "start").distinct()


def indexed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))


def proximity_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text", length: int = 13,
                      slop: int = 5) -> DataFrame:
    """``key, item``: documents that hold the rarest terms of some window of an item in the
    window's order and distance, give or take ``slop`` words.  Exact matches are among them."""
    own, windows = indexed(docs, key, text), keep(phrase_windows(items, item_key, item_text, length), "windows")
    lookup = keep(rarest_terms(own, windows), "lookup")
    return (aligned(own, lookup, slop).join(small(windows, BROADCAST_ROWS), "window")
            .select(F.col("id").alias(key), F.explode("items").alias("item")).distinct())


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", length: int = 13,
                  one_in: int = 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A document word is hit if it lies in an occurrence of any window: ``length``
    consecutive words of an item, or all words of a shorter item.  ``items`` are the
    items with such windows, sorted as text.  A document is contaminated if at least one
    in ``one_in`` of its words is hit.  Null and empty texts, of documents or items, have
    no words; null item keys are left out of ``items``; repeated rows each get a row;
    existing columns of the new names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    own, windows = indexed(docs, key, text), keep(phrase_windows(items, item_key, item_text, length), "windows")
    lookup = keep(rarest_terms(own, windows), "lookup")
    candidates = (aligned(own, lookup).join(small(windows, BROADCAST_ROWS), "window").groupBy("id", "body")
                  .agg(F.sort_array(F.collect_set(F.struct("start", "phrase", "items"))).alias("__found")))
    joined = join_results(docs, key, text, candidates, "__found")
    exact = F.expr("filter(__found, f -> slice(__words, f.start + 1, size(f.phrase)) = f.phrase)")
    # Hits in order of their start: each adds the words beyond where the last one ended.
    hit = F.expr("""aggregate(__exact, struct(0 as n, 0 as upto), (a, f) -> struct(
        a.n + greatest(0, f.start + size(f.phrase) - greatest(f.start, a.upto)) as n,
        greatest(a.upto, f.start + size(f.phrase)) as upto)).n""")
    out = (joined.withColumn("__words", words(text)).withColumn("__exact", exact)
           .withColumn("n_words", F.coalesce(F.size("__words"), F.lit(0)).cast("long"))
           .withColumn("n_hit", F.coalesce(hit, F.lit(0)).cast("long"))
           .withColumn("items", F.coalesce(F.expr("array_sort(array_distinct(flatten(__exact.items)))"),
                                           F.array().cast("array<string>"))))
    return out.select(*docs.columns, F.greatest("n_words", F.lit(0)).alias("n_words"), "n_hit", "items",
                      ((F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
