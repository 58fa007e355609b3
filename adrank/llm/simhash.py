"""Near-duplicate documents by SimHash fingerprints, linked by a trie self-join.

Fingerprints are kept once each in a binary trie.  Its upper part is cut into
subtries of bounded size; Spark pairs the subtries whose prefixes are within the
error budget.  Inside each pair the two subtries are walked down together: a pair of
nodes carries the bits that differ so far and is dropped once they exceed the budget.
Matches are merged into a forest on the spot, so a family of many near copies leaves
one link per fingerprint rather than one per pair.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from adrank.llm.batches import keep, with_text_columns
from adrank.llm.components import components, joined

# Fingerprints in one subtrie, node pairs walked at once, and shingles hashed at once.
SUBTRIE = 4096
FRONTIER = 1 << 17
SHINGLES = 1 << 16


def fingerprint(text: str | None, words: int, seed: int) -> int:
    """A bit is 1 if set in over half of the shingles' hashes; no word gives 0."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = iter([b" ".join(found)])
    else:
        shingles = map(b" ".join, zip(*(itertools.islice(found, k, None) for k in range(words))))
    total, n = np.zeros(64, np.int64), 0
    while block := list(itertools.islice(shingles, SHINGLES)):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, block, itertools.repeat(seed)), "<u8", len(block))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with ``print``, the fingerprint of each whole text as a long.

    A-Z are lower-cased; words are what ASCII white space parts; shingles are ``words``
    consecutive words, repeats included.  A null text has no words.
    """
    def prepare():
        return lambda texts: [pa.array(np.array([fingerprint(t, words, seed) for t in texts], np.uint64)
                                       .view(np.int64))]

    return with_text_columns(docs, text, "print long", prepare)


def prefix(bits: int, of: str = "print") -> Column:
    return F.shiftrightunsigned(of, 64 - bits)


def subtries(prints: DataFrame, size: int = SUBTRIE) -> DataFrame:
    """Cut distinct fingerprints into ``depth, prefix, prints`` of at most ``size`` prints.

    A prefix with more goes down four bits at a time, so a cluster of close
    fingerprints is split as deep as it takes.
    """
    total = prints.count()
    depth, open_, leaves = max(1, min(32, (2 * total // size).bit_length())), prints, []
    while True:
        named = open_.withColumn("prefix", prefix(depth))
        counts = keep(named.groupBy("prefix").agg(F.count("*").alias("n")), "subtrie-sizes")
        full = counts.where(F.col("n") > size).select("prefix")
        more = full.limit(1).count() > 0
        fits = named.join(full, "prefix", "left_anti") if more else named
        leaves.append(fits.groupBy("prefix").agg(F.sort_array(F.collect_list("print")).alias("prints"))
                      .select(F.lit(depth).alias("depth"), "prefix", "prints"))
        if not more:
            break
        open_ = keep(named.join(full, "prefix", "left_semi").select("print"), "crowded-prints")
        depth = min(64, depth + 4)
    out = leaves[0]
    for leaf in leaves[1:]:
        out = out.unionByName(leaf)
    return keep(out, "subtries")


def subtrie_pairs(tries: DataFrame, budget: int) -> DataFrame:
    """Pairs of subtries whose prefixes differ in at most ``budget`` bits, each pair once."""
    spark = tries.sparkSession
    names = tries.select("depth", "prefix")
    depths = [r["depth"] for r in names.select("depth").distinct().collect()]  # at most 64
    masks = spark.createDataFrame(
        [(d, sum((1 << bit for bit in bits), 0) - (1 << 64 if 63 in bits else 0))
         for d in depths for k in range(budget + 1) for bits in itertools.combinations(range(d), k)],
        "at long, mask long")
    own = F.expr("shiftrightunsigned(prefix, cast(depth - at as int))")
    near = (names.join(F.broadcast(masks), F.col("at") <= F.col("depth"))
            .select("depth", "prefix", "at", own.bitwiseXOR(F.col("mask")).alias("other"))
            .where("at < depth or other <= prefix"))
    first = tries.select("depth", "prefix", F.col("prints").alias("one"))
    second = tries.select(F.col("depth").alias("at"), F.col("prefix").alias("other"), F.col("prints").alias("two"))
    exists = near.join(second.select("at", "other"), ["at", "other"], "left_semi")
    return exists.join(first, ["depth", "prefix"]).join(second, ["at", "other"]).select("one", "two")


def walk(one: np.ndarray, two: np.ndarray, budget: int):
    """Yield positions (i, j) of close fingerprints in two sorted arrays.

    A node of the trie is a run of a sorted array.  Pairs of nodes go down together,
    bit by bit; pairs of very small runs are compared directly.  The frontier is
    worked off in parts, deepest first, which bounds its size.
    """
    stack = [(63, np.array([[0], [len(one)], [0], [len(two)], [0]]))]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        a, a_end, b, b_end, _ = nodes
        few = ((a_end - a) * (b_end - b) <= 4) | (bit < 0)
        if few.any():
            yield from compared(one, two, *nodes[:4, few], budget)
        nodes = nodes[:, ~few]
        if not nodes.shape[1]:
            continue
        a, a_end, b, b_end, spent = nodes
        a_cut, b_cut = (cut(array, lo, hi, bit) for array, lo, hi in ((one, a, a_end), (two, b, b_end)))
        children = np.concatenate([
            np.stack([a, a_cut, b, b_cut, spent]), np.stack([a_cut, a_end, b_cut, b_end, spent]),
            np.stack([a, a_cut, b_cut, b_end, spent + 1]), np.stack([a_cut, a_end, b, b_cut, spent + 1])], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        stack.append((bit - 1, children[:, alive]))


def cut(array: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where ``bit`` turns from 0 to 1 in each run of the sorted array."""
    head = array[start] >> np.uint64(bit) | np.uint64(1)
    return np.clip(np.searchsorted(array, head << np.uint64(bit)), start, end)


def compared(one, two, a, a_end, b, b_end, budget):
    """Compare all fingerprints of small runs, in blocks of bounded size."""
    wide = b_end - b
    sizes = (a_end - a) * wide
    ends = np.cumsum(sizes)
    for first in range(0, int(ends[-1]), FRONTIER):
        nth = np.arange(first, min(first + FRONTIER, int(ends[-1])))
        run = np.searchsorted(ends, nth, side="right")
        nth = nth - (ends[run] - sizes[run])
        i, j = a[run] + nth // wide[run], b[run] + nth % wide[run]
        close = np.bitwise_count(one[i] ^ two[j]) <= budget
        yield i[close], j[close]


def close_prints(prints: DataFrame, budget: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``budget`` or fewer bits apart."""
    def match(batches):
        for batch in batches:
            for one, two in zip(batch.column(0), batch.column(1)):
                a, b = (np.sort(x.values.to_numpy().view(np.uint64)) for x in (one, two))
                nodes = np.unique(np.concatenate([a, b]))
                at_a, at_b = np.searchsorted(nodes, a), np.searchsorted(nodes, b)
                roots = np.arange(len(nodes))
                for i, j in walk(a, b, budget):
                    roots = joined(roots, at_a[i], at_b[j])
                linked = np.flatnonzero(roots != np.arange(len(nodes)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked].view(np.int64)), pa.array(nodes[roots[linked]].view(np.int64))],
                    names=["a", "b"])

    pairs = subtrie_pairs(subtries(prints), budget)
    return pairs.repartition(F.xxhash64("one", "two")).mapInArrow(match, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                    seed: int = 42, budget: int = 2) -> DataFrame:
    """``key, print, component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``budget`` bits;
    ``component_id`` is the smallest non-null key reachable over links, itself
    included.  Null and empty texts have fingerprint zero and are linked like others;
    repeated rows each get a row; an empty table gives none.
    """
    marked = keep(fingerprints(docs.select(key, text), text, words, seed).select(key, "print"), "fingerprints")
    smallest = keep(marked.groupBy("print").agg(F.min(key).alias("_smallest")), "distinct-prints")
    groups = components(close_prints(smallest.select("print"), budget))
    rooted = smallest.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "_smallest", F.coalesce("component", "print").alias("_root"))
    names = rooted.groupBy("_root").agg(F.min("_smallest").alias("component_id"))
    return (marked.join(rooted.join(names, "_root").select("print", "component_id"), "print")
            .select(key, "print", "component_id"))
