"""Whitens embeddings: exact covariances from bit planes, then principal axes.

Entries are rounded down to multiples of 1 / SCALE.  Each dimension's values, shifted to be
non-negative, are cut into bit planes; a plane's bits of 64 rows make one word.  The number
of common bits of two planes, times the planes' weights, gives exact cross-products, which
are centred as whole numbers before the eigenvectors are computed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from adrank.llm.batches import keep

SCALE = 256
LIMB = 24  # cross-products leave a task in parts of so many bits, so that none overflows


def usable(vector: Column) -> Column:
    """A vector that is not null and has no null or non-finite entry."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def steps(vector: Column) -> Column:
    """Entries as whole numbers of steps of 1 / SCALE; those beyond a long become its limit."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def entries(column: pa.Array, width: int) -> np.ndarray:
    """Lists of longs as rows of a matrix, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def common_bits(rows: np.ndarray, planes: int) -> np.ndarray:
    """``[i, j, k]``: how many pairs of set bits with weights that multiply to 2^k columns i
    and j >= i have, over all rows of unsigned values below 2^planes."""
    n, width = rows.shape
    bits = np.zeros((width * planes, -(-n // 64) * 64), np.uint8)
    for plane in range(planes):
        bits[plane::planes, :n] = (rows >> np.uint64(plane) & np.uint64(1)).T
    words = np.packbits(bits, axis=1).view(np.uint64)
    out = np.zeros((width, width, 2 * planes - 1), np.int64)
    for at, word in enumerate(words):
        i, plane = divmod(at, planes)
        if word.any():
            common = np.bitwise_count(words[i * planes:] & word).sum(1, dtype=np.int64)
            out[i, i:, plane:plane + planes] += common.reshape(-1, planes)
    return out


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with sums per dimension, and unit axes by falling variance."""
    n: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    largest: int  # no fitted entry is further from zero


def cross_products(fitted: DataFrame, width: int, low: int, high: int) -> np.ndarray:
    """Exact sums of products of every two columns of ``x - low``; a last column holds ones,
    so its products are the columns' sums and the number of rows."""
    planes = max(1, (high - low).bit_length())

    def count(batches):
        total = np.zeros((width + 1, width + 1, 2 * planes - 1), np.int64)
        for batch in batches:
            # Wraps around where a difference needs the 64th bit, which gives the right one.
            shifted = entries(batch.column(0), width).view(np.uint64) - np.uint64(low % 2**64)
            total += common_bits(np.hstack([shifted, np.ones((len(shifted), 1), np.uint64)]), planes)
        i, j = np.triu_indices(width + 1)
        for part in range(0, 2 * planes - 1, LIMB):
            powers = total[i, j, part:part + LIMB]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i), pa.array(j), pa.array(np.full(len(i), part)), pa.array(powers @ (1 << np.arange(powers.shape[1])))],
                names=["i", "j", "part", "n"])

    parts = fitted.select("x").mapInArrow(count, "i long, j long, part long, n long").groupBy("i", "j", "part").agg(F.sum("n").alias("n"))
    out = np.zeros((width + 1, width + 1), object)
    for row in parts.collect():  # a few rows for each pair of dimensions
        out[row["i"], row["j"]] += row["n"] << row["part"]
    return np.triu(out) + np.triu(out, 1).T


def distinct_steps(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``x``: each distinct usable vector, in steps, once."""
    return keep(vectors.where(usable(F.col(vector))).select(steps(F.col(vector)).alias("x")).distinct(), "fitted-vectors")


def fit_whitening(fitted: DataFrame, components: int) -> Whitening:
    """The first ``components`` principal axes of a table of distinct vectors ``x``."""
    shape = fitted.agg(F.max(F.size("x")).alias("width"), F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high")).first()
    width, low, high = shape["width"] or 0, min(0, shape["low"] or 0), max(0, shape["high"] or 0)
    if not width:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0)
    products = cross_products(fitted, width, low, high)
    n, sums = products[width, width], products[:width, width]
    # n² times the covariance, in whole numbers; a shift of all values does not change it.
    covariance = ((n * products[:width, :width] - np.outer(sums, sums)) / n ** 2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes.T[::-1][:components]
    return Whitening(n, [int(s) + n * low for s in sums], axes, variances,
                     variances / max(np.trace(covariance), np.finfo(float).tiny), max(high, -low))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``deviation`` and ``whitened``; rows with an unusable vector go.

    ``whitened`` holds the rounded vector's place on each axis, centred and in units of the
    standard deviation, null on an axis without variance.  ``deviation`` is the squared
    distance to the mean times n², null beyond the range of a long.  Vectors shorter than the
    longest are filled up with zeros.  Columns of the two names are replaced.
    """
    added = StructType.fromDDL("deviation long, whitened array<double>")
    vectors = vectors.drop(*added.names)
    rows = vectors.where(usable(F.col(vector))).withColumn("__x", steps(F.col(vector)))
    schema = StructType(vectors.schema.fields + added.fields)
    width, n = len(model.sums), model.n
    floor = width * np.finfo(float).eps * (model.variances[0] if width else 0)
    flat = model.variances <= floor

    def project(batches):
        exact = np.int64 if model.largest ** 2 * max(n, 1) * max(width, 1) < 2**62 else object
        sums = np.array(model.sums, exact)
        square = sum(s * s for s in model.sums)
        mean = np.array([s / n for s in model.sums])
        scaled = model.axes / np.sqrt(np.where(flat, 1, model.variances))[:, None]
        for batch in batches:
            x = entries(batch.column("__x"), width)
            whole = x.astype(exact)
            far = [n * n * int(a) - 2 * n * int(b) + square for a, b in zip((whole * whole).sum(1), whole @ sums)]
            values = (x - mean) @ scaled.T
            places = pa.array(values.ravel(), mask=np.tile(flat, len(x)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f if f < 2**63 else None for f in far], pa.int64()),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(flat), places)], names=schema.names)

    return rows.mapInArrow(project, schema)


def identity_error(fitted: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened fitted vectors is from the identity, at most in
    any entry, to nine decimals; null if no axis has variance."""
    unit = whiten(fitted.withColumn("v", F.transform("x", lambda x: x / F.lit(float(SCALE)))), model, "v")
    at = lambda i: F.get("whitened", F.lit(i))
    pairs = [(i, j) for i in range(len(model.axes)) for j in range(i + 1)]
    found = unit.agg(F.count("*"), *[F.avg(at(i) * at(j)) for i, j in pairs]).first()[1:]
    return max((round(abs(v - (i == j)), 9) for (i, j), v in zip(pairs, found) if v is not None), default=None)
