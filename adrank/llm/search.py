"""Ranked lexical search with an index in strata of equal document length.

Documents are grouped by their length normaliser m.  Within a stratum each term's postings
are in order of tf, so a term's impact is computed once per tf and its last posting has the
largest one.  These maxima bound what a query can score in a stratum: strata are visited in
order of that bound, until it falls below the worst of the best scores found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from adrank.llm.batches import keep, with_text_columns

# Text of the queries that are searched for in one pass over the documents.
QUERY_BYTES = 8 << 20
# Bytes to terms: letters lower-cased, other ASCII characters but digits to spaces.
TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return (text or b"").translate(TO_TERMS).split()


@dataclass(frozen=True)
class Queries:
    """Queries by position: names, and the numbers and weights of their terms, end to end."""
    names: pa.Array
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def parts(self) -> list[tuple[list[int], list[int]]]:
        return [(self.terms[a:b].tolist(), self.weights[a:b].tolist()) for a, b in zip(self.starts, self.starts[1:])]


def count_terms(docs: DataFrame, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """``id, n, terms, times``: a document's number of terms, and those in ``numbers``."""
    def prepare():
        def compute(texts: list) -> list:
            found = [terms_of(t) for t in texts]
            known = [Counter(map(numbers.get, f)) for f in found]
            for k in known:
                k.pop(None, None)
            return [pa.array(map(len, found), pa.int64()), pa.array([list(k) for k in known], pa.list_(pa.int32())),
                    pa.array([list(k.values()) for k in known], pa.list_(pa.int64()))]
        return compute
    return with_text_columns(docs.withColumn(text, F.col(text).cast("binary")), text,
                             "n long, terms array<int>, times array<long>", prepare).drop(text)


@dataclass
class Stratum:
    """Documents of one m; ``postings`` has the places and impacts of a term by rising tf."""
    ids: np.ndarray
    postings: dict[int, tuple[np.ndarray, np.ndarray]]

    def bounds(self, queries: Queries, most: np.ndarray) -> np.ndarray:
        """The most that each query can score here; ``most`` is scratch space, all zeros."""
        here = list(self.postings)
        most[here] = [impact[-1] for _, impact in self.postings.values()]
        out = np.add.reduceat(most[queries.terms] * queries.weights, queries.starts[:-1])
        most[here] = 0
        return out

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        out = np.zeros(len(self.ids), np.int64)
        for term, weight in zip(terms, weights):
            if term in self.postings:
                places, impact = self.postings[term]
                out[places] += weight * impact
        return out


def strata(batch: pa.RecordBatch) -> Iterator[Stratum]:
    """The strata that a batch of ``id, m, terms, times`` holds, or parts of them."""
    ids, m = (batch.column(c).to_numpy() for c in ("id", "m"))
    sizes = np.diff(batch.column("terms").offsets.to_numpy())
    terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
    place = np.repeat(np.arange(len(ids)), sizes)
    order = np.lexsort((times, terms, m[place]))
    place, terms, times = place[order], terms[order], times[order]
    cuts = np.flatnonzero(np.diff(m[place], prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        docs, own = np.unique(place[a:b], return_inverse=True)
        tf, which = np.unique(times[a:b], return_inverse=True)
        impact = (1_000_000_000 * tf // (1000 * tf + 20 * m[place[a]]))[which]
        first = np.flatnonzero(np.diff(terms[a:b], prepend=-1))
        yield Stratum(ids[docs], dict(zip(terms[a:b][first].tolist(), zip(np.split(own, first[1:]), np.split(impact, first[1:])))))


def best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest positive scores, equal ones by rising id."""
    least = max(1, np.partition(scores, -top)[-top] if len(scores) > top else 1)
    ids, scores = ids[scores >= least], scores[scores >= least]
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def search_index(index: DataFrame, queries: Queries, top: int, key_type: str) -> DataFrame:
    """``query, id, score``: each task's best documents for every query."""
    def search(batches):
        parts, most = queries.parts(), np.zeros(int(queries.terms.max()) + 1, np.int64)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            own = list(strata(batch))
            bounds = np.array([s.bounds(queries, most) for s in own]).reshape(len(own), len(queries))
            for q, visits in enumerate(np.argsort(-bounds, axis=0).T.tolist()):
                for s in visits:
                    ids, scores = found[q]
                    # A bound equal to the worst score may still hold a smaller id.
                    if bounds[s, q] < (scores[-1] if len(scores) == top else 1):
                        break
                    more = best(own[s].ids, own[s].scores(*parts[q]), top)
                    found[q] = best(np.append(ids, more[0]), np.append(scores, more[1]), top)
        names = queries.names.take(pa.array(np.repeat(np.arange(len(found)), [len(i) for i, _ in found])))
        yield pa.RecordBatch.from_arrays([names, *(pa.array(np.concatenate(x)) for x in zip(*found))], names=["query", "id", "score"])
    return index.mapInArrow(search, f"query {key_type}, id long, score long")


def search_block(docs: DataFrame, text: str, items: pa.Table, top: int, key_type: str) -> DataFrame | None:
    """Search for the queries ``query, texts`` of one block; none if they have no term."""
    per_item = [sorted({t for text in texts for t in terms_of(text)}) for texts in items["texts"].to_pylist()]
    asked = [i for i, terms in enumerate(per_item) if terms]
    if not asked:
        return None
    numbers = {t: i for i, t in enumerate(sorted({t for terms in per_item for t in terms}))}
    counted = keep(count_terms(docs, text, numbers), "term-counts")
    size = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = {r["term"]: r["n"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weight = [math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))]
    terms = [np.array([numbers[t] for t in per_item[i]]) for i in asked]
    queries = Queries(items["query"].combine_chunks().take(pa.array(asked)), np.cumsum([0, *map(len, terms)]),
                      np.concatenate(terms), np.array(weight)[np.concatenate(terms)])
    m = F.expr(f"50 + (50 * n * {size['docs']}L) div {max(1, size['terms'])}L").alias("m")
    placed = counted.where("id is not null and size(terms) > 0").select("id", m, "terms", "times")
    index = keep(placed.repartitionByRange("m", F.xxhash64("id")).sortWithinPartitions("m"), "strata")
    return search_index(index, queries, top, key_type)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item, rank, key, score``: the ``top`` best documents for each item, best first.

    A document scores the sum of weight x impact over the item's terms, each once; the
    weight falls with the number of documents that hold the term, the impact rises with
    tf and falls with the document's length.  Equal scores are ranked by key.  Rows of
    equal item id, null included, are one item.  Items and documents without a term have no
    rows.  A document with a null key counts, but cannot be found; repeated rows are
    documents of their own.  Items are searched for in blocks of bounded size, each in one
    pass over all documents.
    """
    own = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("query"), F.col(item_text).cast("binary").alias("text"))
    blocks = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    key_type = asked.schema["query"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"query {key_type}, id long, score long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        texts = part.groupBy("query").agg(F.collect_set("text").alias("texts")).toArrow()
        more = search_block(own, "text", texts, top, key_type)
        found = found if more is None else found.unionByName(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("query").alias(item), "rank", F.col("id").alias(key), "score")
