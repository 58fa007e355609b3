"""Near-duplicate embeddings with an inverted multi-index.

Unit vectors are cut in halves, each with a codebook of its own; pairs of codes form a
grid of cells.  A vector visits cells in order of distance, by multi-sequence traversal
of its two sorted code lists, until the distance at which sample vectors turned by the
threshold's angle were found with the target recall.  Vectors of visited cells are then
compared exactly, in blocks of bounded size.  Equal vectors are kept once with a count.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from adrank.llm.batches import keep, small
from adrank.llm.components import components, joined

SAMPLE = 8192
BLOCK = 512  # vectors compared at once, at most
CELL = 256  # vectors of a label in a cell, on average
CODES = (4, 512)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large or small components."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of a bounded sample, started from evenly spread points."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        near = distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=codes)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between all points and centres."""
    return np.maximum(0, (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1))


def traverse(first: np.ndarray, second: np.ndarray, limit: float):
    """Cells in order of distance up to ``limit``, from the distances to both codebooks."""
    a, b = np.argsort(first), np.argsort(second)
    heap, met = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap and heap[0][0] <= limit:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]) * len(second) + int(b[j])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in met:
                met.add((i, j))
                heapq.heappush(heap, (first[a[i]] + second[b[j]], i, j))


@dataclass(frozen=True)
class MultiIndex:
    width: int
    first: np.ndarray
    second: np.ndarray
    reach: float = 0.0  # how much farther than its own cell a vector looks, in squared distance

    def codes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.width // 2
        return distances(rows[:, :half], self.first), distances(rows[:, half:], self.second)


def turned(points: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors at ``cosine`` from those given, each turned along the difference of two
    others: as the data vary, but not towards a crowded place."""
    other = np.roll(points, 1, axis=0) - np.roll(points, 2, axis=0)
    across = other - (other * points).sum(1, keepdims=True) * points
    return cosine * points + np.sqrt(max(0.0, 1 - cosine ** 2)) * unit(across + 1e-12)


def fit_index(vectors: DataFrame, threshold: float, recall: float) -> MultiIndex:
    """Codebooks and reach from at most SAMPLE vectors.

    A link at the threshold is the hardest to find, so the reach is what leads from a
    share ``recall`` of the sample to its vectors turned by just that angle.  This needs no
    links in the data and does not depend on how they are spread.  A ``recall`` of 1 visits
    all cells.
    """
    shape = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"),
                        F.approx_count_distinct("label").alias("labels")).first()
    width = max(2, shape["width"] or 0)
    drawn = [r["vector"] for r in vectors.select("vector", F.xxhash64("id").alias("h")).orderBy("h").limit(SAMPLE).collect()]
    if not drawn:
        return MultiIndex(width, np.zeros((1, width // 2)), np.zeros((1, width - width // 2)))
    points = unit(np.array([list(v) + [0.0] * (width - len(v)) for v in drawn], float))
    cells = shape["n"] / max(1, shape["labels"]) / CELL
    codes = int(min(np.clip(np.ceil(np.sqrt(cells)), *CODES), len(points)))
    index = MultiIndex(width, codebook(points[:, :width // 2], codes), codebook(points[:, width // 2:], codes))
    if recall >= 1:
        return replace(index, reach=np.inf)
    own, link = index.codes(points), index.codes(turned(points, threshold))
    at = np.arange(len(points))
    farther = sum(d[at, l.argmin(1)] - d.min(1) for d, l in zip(own, link))
    return replace(index, reach=float(np.quantile(farther, recall, method="higher")) + 1e-9)


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """``label, h1, h2, id, copies, vector``: usable vectors, equal ones of a label once."""
    return rows.where("usable").groupBy("label", "h1", "h2").agg(
        F.min("key").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))


def usable(vector: Column) -> Column:
    """A vector with a direction: no null or non-finite component, not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def placed_vectors(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """``label, id, copies, vector, dims, cell, visits``: each vector's cell and those it
    visits.  Of two cells only the lower one's vectors visit the other's, so no pair is
    met twice, but for pairs within a cell."""
    fields = vars(index)
    label, vector = (vectors.schema[c].dataType.simpleString() for c in ("label", "vector"))

    def assign(batches):
        own = MultiIndex(**fields)
        for batch in batches:
            first, second = own.codes(unit(matrix(batch.column("vector"), own.width)))
            limit = first.min(1) + second.min(1) + own.reach
            cells = first.argmin(1) * len(own.second) + second.argmin(1)
            visits = [[cell, *(c for c in traverse(*x) if c > cell)] for cell, *x in zip(cells.tolist(), first, second, limit)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells), pa.array(visits, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "cell", "visits"])

    return keep(vectors.select("label", "id", "copies", "vector", F.size("vector").alias("dims")).mapInArrow(
        assign, f"label {label}, id long, copies long, vector {vector}, dims int, cell long, visits array<long>"), "cells")


def blocks_of(rows: DataFrame, cell: list[str]) -> DataFrame:
    """Rows with equal ``cell`` columns in blocks of about BLOCK: ``block, cell columns, rows``."""
    parts = rows.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    split = rows.join(small(parts, 100_000), cell).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    return keep(split.groupBy(*cell, "part").agg(F.collect_list(F.struct("id", "copies", "vector")).alias("rows"))
                .select(F.xxhash64(*cell, "part").alias("block"), *cell, "rows"), "blocks")


def links(placed: DataFrame, width: int, threshold: float) -> DataFrame:
    """``id, n, root``: how many vectors each one links to in a pair of blocks, and another
    vector of the set it forms there, so a dense set leaves one row per vector."""
    cell = ["label", "dims", "cell"]
    members = blocks_of(placed, cell)
    visits = placed.withColumn("from", F.col("cell")).withColumn("cell", F.explode("visits"))
    visitors = blocks_of(visits.withColumn("same", F.col("cell") == F.col("from")), [*cell, "same"])
    # Names are joined first, so that the blocks of a hot cell meet in many tasks.
    pairs = visitors.select(F.col("block").alias("one"), *cell, "same").join(
        members.select(F.col("block").alias("two"), *cell), cell).select("one", "two", "same")

    def compare(batches):
        for batch in batches:
            for one, two, same in zip(batch.column("a"), batch.column("b"), batch.column("same").to_pylist()):
                a, b = one.values, two.values
                ids = [x.field("id").to_numpy() for x in (a, b)]
                near = unit(matrix(a.field("vector"), width)) @ unit(matrix(b.field("vector"), width)).T >= threshold
                if same:  # both are visitors and members
                    near &= ids[0][:, None] < ids[1]
                n = np.concatenate([near @ b.field("copies").to_numpy(), near.T @ a.field("copies").to_numpy()])
                i, j = np.nonzero(near)
                names, place = np.unique(np.concatenate(ids), return_inverse=True)
                roots = joined(np.arange(len(names)), place[i], place[len(a) + j])
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(names[place[used]]), pa.array(n[used].astype(np.int64)),
                                                  pa.array(names[roots[place[used]]])], names=["id", "n", "root"])

    sides = [blocks.select(F.col("block").alias(name), F.col("rows").alias(to))
             for blocks, name, to in ((visitors, "one", "a"), (members, "two", "b"))]
    full = pairs.join(sides[0], "one").join(sides[1], "two").select("a", "b", "same")
    return full.mapInArrow(compare, "id long, n long, root long")


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = 0.93, recall: float = 0.995) -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    Rows of equal, non-null label link if the cosine of their vectors, in doubles, is at
    least ``threshold``; ``component_id`` is the smallest key reachable over links, itself
    included, and ``kept`` marks that row.  Null labels and vectors, zero vectors and those
    with null or non-finite components link with nothing, nor do vectors of different
    length or rows with a null key.  Repeated rows are copies that link with each other.
    """
    rows = keep(vectors.select(
        F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2"),
        (usable(F.col(vector)) & F.col(label).isNotNull() & F.col(key).isNotNull()).alias("usable")), "vectors")
    once = keep(distinct_vectors(rows), "distinct-vectors")
    index = fit_index(once, threshold, recall)
    found = keep(links(placed_vectors(once, index), index.width, threshold), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    rooted = (once.drop("vector").join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
              .withColumn("root", F.coalesce("component", "id")))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    done = rooted.join(smallest, "root").select(
        "label", "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id",
        F.lit(True).alias("usable"))
    out = rows.drop("vector").join(done, ["label", "h1", "h2", "usable"], "left")
    component = F.coalesce("component_id", "key")
    return out.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"))
