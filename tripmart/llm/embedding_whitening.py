"""Whitening of embeddings: uncorrelated components of variance one, from exact covariances.

Entries become whole numbers first. A task packs its rows into words of 64 bits, one word for every bit plane of
every dimension; the number of bits that two planes share, weighted by their places, adds up to the exact sum of
products of two dimensions. Sums of whole numbers don't depend on how rows are split, so neither does the result.
They are centred as whole numbers too, and only then become the floating-point matrix whose eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import arrays
from tripmart.llm.components import checkpointed

#: An entry c becomes floor(SCALE * c) + OFFSET. Scaled entries beyond LARGEST count as that.
SCALE, OFFSET, LARGEST = 64, 1_000_000, 2.0**52
COMPONENTS = 16
#: Components whose variance is a smaller share of the largest one are rounding errors and left out.
LEAST_SHARE = 1e-12
#: Rows whose bits are packed at a time.
ROWS = 16_384


@dataclass
class Whitening:
    """A fitted whitening. `sums` holds the sums of the entries less OFFSET modulo 2**64, `directions` one column for each component."""

    n: int
    sums: np.ndarray
    means: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def length(self) -> int:
        return len(self.sums)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - OFFSET - self.means) @ self.directions

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of (n * x - sum)**2 over the entries of each row, and whether it fits into 64 bits."""
        # Sums of 64-bit integers wrap around, which cancels out where the result fits.
        about = np.square(self.n * (x - OFFSET - self.means)).sum(1)
        return np.square(self.n * (x - OFFSET) - self.sums).sum(1), about < 2.0**63 * (1 - 1e-9)


def whole_numbers(vector: Column) -> Column:
    """Entries as whole numbers; null where the vector or an entry is null or not finite, or the vector is empty."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector) > 0)
    scaled = lambda c: F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(scaled(c)) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns of `x` and of the products of each two of them, as Python integers."""
    low = x.min(0)
    shifted = (x - low).astype(np.uint64)
    bits, width = max(1, int(shifted.max()).bit_length()), x.shape[1]
    padded = np.zeros((-(-len(x) // 64) * 64, width), np.uint64)
    padded[:len(x)] = shifted
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8).T, axis=1) for b in range(bits)]
    planes = np.ascontiguousarray(np.concatenate(planes)).view(np.uint64)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        common[i, i:] = common[i:, i] = np.bitwise_count(planes[i:] & plane).sum(1, dtype=np.int64)
    kind = np.int64 if 2 * bits + len(x).bit_length() < 63 else object
    common = common.astype(kind).reshape(bits, width, bits, width)
    crossed = sum(common[a, :, b, :] * (1 << a + b) for a in range(bits) for b in range(bits)).astype(object)
    sums = sum(np.diagonal(common[a, :, a, :]) * (1 << a) for a in range(bits)).astype(object)
    low = low.astype(object)
    return sums + len(x) * low, crossed + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (i, j, total): sums of products of dimensions i <= j over a task's rows; j is -1 for plain sums and i too for the number of rows."""
    n, sums, crossed = 0, 0, 0
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS):
            x = _matrix(batch.column(0).slice(begin, ROWS)) - OFFSET
            s, c = products(x)
            n, sums, crossed = n + len(x), sums + s, crossed + c
    if n:
        i, j = np.triu_indices(len(sums))
        totals = [n, *sums, *crossed[i, j]]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-1], np.arange(len(sums)), i]), pa.int32()), pa.array(np.concatenate([[-1] * (len(sums) + 1), j]), pa.int32()),
                                          pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], names=["i", "j", "total"])


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = model.directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                w = model.apply(_matrix(batch.column(0)))
                total += np.concatenate([w.T @ w, w.sum(0)[None]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "total"])

    rows = vectors.mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.array([r["total"] for r in sorted(rows)]).reshape(size + 1, size) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit on all distinct vectors of whole numbers.

    Null and empty vectors and those with null or non-finite entries are left out, and so are vectors that have not the most
    frequent length (of equally frequent ones the greatest). Repeated vectors count once. Without vectors, or if all are
    equal, there are no components. The driver gets one number for each pair of dimensions.
    """
    distinct = checkpointed(vectors.select(whole_numbers(vectors[vector]).alias("x")).where("x IS NOT NULL").distinct())
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    width = lengths["length"]
    distinct = distinct.where(F.size("x") == width)
    totals = {(r["i"], r["j"]): int(r["total"]) for r in
              distinct.mapInArrow(_scatter, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    n, sums = totals[-1, -1], [totals[i, -1] for i in range(width)]
    covariance = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = (n * totals[i, j] - sums[i] * sums[j]) / (n * n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = np.flatnonzero(variances > LEAST_SHARE * max(variances[0], 0))[:components]
    axes = axes[:, kept]
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(len(kept))] < 0, -1, 1) if len(kept) else axes
    wrapped = np.array([s % 2**64 for s in sums], np.uint64).view(np.int64)
    model = Whitening(n, wrapped, np.array([s / n for s in sums]), axes / np.sqrt(variances[kept]), variances[kept] / max(np.trace(covariance), np.finfo(float).tiny))
    model.identity_error = _identity_error(distinct, model) if len(kept) else 0.0
    return model


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows with usable vectors (see `fit`) and columns whitened and deviation in place of any of these names.

    whitened has an entry for each component. deviation is the exact squared distance from the mean, times n squared; null where
    it exceeds 64 bits. Repeated rows stay.
    """

    def run(column: pa.Array) -> list:
        x = _matrix(column).reshape(len(column), model.length)
        far, fits = model.deviations(x)
        w = model.apply(x)
        offsets = pa.array(np.arange(len(x) + 1) * w.shape[1], pa.int32())
        return [pa.ListArray.from_arrays(offsets, pa.array(w.ravel())), pa.array(far, mask=~fits)]

    added = pa.schema([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())])
    x = whole_numbers(vectors[vector])
    return arrays.with_columns(vectors.where(F.size(x) == model.length), [x], added, run) if model.length else (
        vectors.limit(0).withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("long")}))
