"""Repeated passages: seed and extend over winnowed anchors.

Of every window of ``length`` consecutive words, the short word run with the smallest
hash is its anchor, so two equal windows hold the same anchor at the same place.
Documents meet only on anchors that occur more than once.  Each such seed is extended
both ways over all windows that chose it.  Where everything around a seed is the same
wherever it occurs, the whole stretch recurs; where surroundings differ, at the borders
of a repeat, its windows are compared one by one.  Stretches that overlap join into
maximal repeats.  Occurrences are counted, never paired, so a passage in a third of all
documents costs one row per occurrence.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.batches import join_results, keep, slices

# Rolling hashes are sums of byte values times powers of an odd number, modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK_WORDS = 1 << 18


POWERS: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    if (base, n) not in POWERS:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        POWERS[base, n] = np.multiply.accumulate(out)
    return POWERS[base, n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


class Hasher:
    """Hashes of word runs of one text, from one pass over its bytes."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b" ".join(words), np.uint8)
        size = 1 << max(16, len(text).bit_length())
        self.down = powers(INVERSE, size)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(BYTES[text] * powers(BASE, size)[:len(text)], out=self.sums[1:])
        gaps = np.flatnonzero(text == 32)
        self.starts = np.concatenate([[0], gaps + 1])
        self.ends = np.concatenate([gaps, [len(text)]])

    def runs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` to ``last``, both included."""
        start, end = self.starts[first], self.ends[last]
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` consecutive hashes, the position of the smallest, the first if tied."""
    best = np.arange(len(hashes))
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        reach += step
    return best


def blocks(words: list[bytes], length: int):
    """Cut a very long text into blocks of words that overlap by a window's surroundings."""
    for at in range(0, max(1, len(words)), BLOCK_WORDS):
        start = max(0, at - 2 * length)
        yield start, at, words[start:at + BLOCK_WORDS + 2 * length]


def seeds(words: list[bytes], length: int, run: int) -> tuple[np.ndarray, ...]:
    """The anchors of a text, each with the windows that chose it: the first window's
    start, the number of windows, the hash of the anchor, that of all words in those
    windows, and for every window start of the text its own hash."""
    found = []
    for start, at, own in blocks(words, length):
        if len(own) < length:
            continue
        hashed = Hasher(own)
        places = np.arange(len(own) - run + 1)
        grams = hashed.runs(places, places + run - 1)
        chosen = anchors(grams, length - run + 1)
        first = np.append(0, np.flatnonzero(chosen[1:] != chosen[:-1]) + 1)
        last = np.append(first[1:], len(chosen)) - 1
        place = start + chosen[first]
        mine = (place >= at) & (place < at + BLOCK_WORDS)
        first, last, gram = first[mine], last[mine], grams[chosen[first[mine]]]
        counts = last - first + 1
        windows = np.arange(first[0], last[-1] + 1) if len(first) else first
        found.append((start + first, counts, gram, hashed.runs(first, last + length - 1),
                      hashed.runs(windows, windows + length - 1)))
    return tuple(map(np.concatenate, zip(*found))) if found else ()


def anchor_table(docs: DataFrame, length: int, run: int, codes=None) -> DataFrame:
    """Anchors of all documents.

    Without ``codes``: only ``gram`` and ``around``, the hashes of the anchor and of its
    surroundings.  With ``codes`` (a broadcast array, by the anchor's low bits): also the
    document and the windows' place, for anchors of code 1 or 2, and for code 2 the hash
    of each window.
    """
    schema = "gram long, around long"
    if codes is not None:
        schema += ", id long, body long, start int, n int, windows array<long>"
        schema = schema.replace("id long", f"id {docs.schema['id'].dataType.simpleString()}")

    def find(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for nth, text in enumerate(part.column("text").to_pylist()):
                    own = seeds((text or "").encode("utf-8", "replace").split(), length, run)
                    if own:
                        rows.append((np.full(len(own[0]), nth), *own))
                if not rows:
                    continue
                doc, start, counts, gram, around, windows = map(np.concatenate, zip(*rows))
                arrays = [pa.array(x.view(np.int64)) for x in (gram, around)]
                if codes is None:
                    yield pa.RecordBatch.from_arrays(arrays, names=["gram", "around"])
                    continue
                code = codes.value[gram & np.uint64(len(codes.value) - 1)]
                sizes = np.where(code == 2, counts, 0)
                used = windows[np.repeat(code == 2, counts)]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(used.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*arrays, part.column("id").take(pa.array(doc)), part.column("body").take(pa.array(doc)),
                     pa.array(start, pa.int32()), pa.array(counts, pa.int32()), lists],
                    names=["gram", "around", "id", "body", "start", "n", "windows"]).filter(pa.array(code > 0))

    return docs.mapInArrow(find, schema)


def seed_codes(docs: DataFrame, length: int, run: int, bits: int) -> np.ndarray:
    """For each value of an anchor's low ``bits`` bits: 0 if every anchor with them occurs
    once, 1 if some recur but each always with the same surroundings, else 2.

    The array's size is fixed; the more anchors share a value, the more rows later steps
    look at in vain, but those decide by whole hashes, so results do not change.
    """
    slot = F.col("gram").bitwiseAND(F.lit((1 << bits) - 1))
    found = (anchor_table(docs, length, run).groupBy("gram", "around").agg(F.count("*").alias("n"))
             .groupBy("gram").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).where("n > 1")
             .groupBy(slot.alias("slot")).agg(F.when(F.max("kinds") > 1, 2).otherwise(1).cast("byte").alias("code")))
    # Sixteen slots a row, two bits each: at most 2**(bits - 4) rows reach the driver.
    packed = (found.groupBy(F.shiftright("slot", 4).alias("row"))
              .agg(F.sum(F.expr("shiftleft(cast(code as long), cast(2 * (slot & 15) as int))")).alias("codes"))).toPandas()
    codes = np.zeros((1 << bits - 4, 16), np.uint8)
    codes[packed["row"]] = packed["codes"].to_numpy(np.int64)[:, None] >> 2 * np.arange(16) & 3
    return codes.ravel()


def repeated_stretches(docs: DataFrame, length: int = 35, run: int = 12, bits: int = 24) -> DataFrame:
    """``id, body, stretches``: where windows of ``length`` words lie that start elsewhere
    too, as an array of first window's start * 2**32 + number of windows.  ``docs`` has
    ``id``, ``body`` (a hash of the text) and ``text``."""
    codes = docs.sparkSession.sparkContext.broadcast(seed_codes(docs, length, run, bits))
    found = keep(anchor_table(docs, length, run, codes), "anchors")
    whole, border = found.where("size(windows) = 0"), found.where("size(windows) > 0")
    # Written first, so that the joins' hot partitions are plain rows that Spark can split.
    recurring = keep(whole.groupBy("gram", "around").agg(F.count("*").alias("times")).where("times > 1"), "recurring")
    stretch = lambda start, n: (F.shiftleft(start.cast("long"), 32) + n).alias("stretch")
    inside = whole.join(recurring, ["gram", "around"]).select("id", "body", stretch(F.col("start"), F.col("n")))
    single = border.select("gram", "id", "body", "start", F.posexplode("windows").alias("nth", "window")).select(
        "gram", "window", "id", "body", (F.col("start") + F.col("nth")).alias("start"))
    again = keep(single.groupBy("gram", "window").agg(F.count("*").alias("times")).where("times > 1"), "windows")
    edges = single.join(again, ["gram", "window"]).select("id", "body", stretch(F.col("start"), F.lit(1)))
    return inside.unionByName(edges).groupBy("id", "body").agg(F.collect_list("stretch").alias("stretches"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """``key, n_words, n_removed, kept``: each document without its repeated passages.

    Words are what ASCII white space parts, unchanged.  A word goes if a window of
    ``length`` consecutive words that covers it also starts anywhere else, in this
    document or another; all copies go.  ``kept`` joins the other words by one space.
    Null and empty texts have no words; repeated rows count as copies of each other and
    each get a row; an empty table gives none.
    """
    own = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    found = repeated_stretches(own, length)
    matched = join_results(docs.select(key, text), key, text, found, "stretches").select(
        F.col(key).alias("id"), F.col(text).alias("text"), "stretches")
    kind = docs.schema[key].dataType.simpleString()

    def remove(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                totals, gone, kept = [], [], []
                for text, stretches in zip(part.column("text").to_pylist(), part.column("stretches")):
                    words = (text or "").encode("utf-8", "replace").split()
                    drop = np.zeros(len(words) + 1, np.int64)
                    if stretches.is_valid:
                        start, n = np.divmod(stretches.values.to_numpy(), 1 << 32)
                        np.add.at(drop, start, 1)
                        np.subtract.at(drop, start + n + length - 1, 1)
                    covered = np.cumsum(drop[:-1]) > 0
                    totals.append(len(words))
                    gone.append(int(covered.sum()))
                    kept.append(b" ".join(itertools.compress(words, ~covered)) if gone[-1] else b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=[key, "n_words", "n_removed", "kept"])

    return matched.mapInArrow(remove, f"`{key}` {kind}, n_words long, n_removed long, kept string")
