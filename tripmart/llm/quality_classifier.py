"""Quality classifier: random-indexing word vectors, pooled for each document, and a two-layer network.

A word's vector is the sum of sparse random index vectors of its neighbours over the whole corpus. Words share
BUCKETS rows by hash, so the table of vectors has a fixed size and can be broadcast. The network sees the mean
and the spread of a document's word vectors. It is trained on a bounded sample of labelled documents; a
temperature fitted on documents that it did not see turns its outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import arrays

BUCKETS, DIMENSIONS, NONZERO = 8192, 32, 4
#: Labelled documents that the network is trained on at most, chosen by a hash of their ids.
SAMPLE = 20_000
HIDDEN, EPOCHS, BATCH, RATE = 32, 60, 256, 3e-3

#: Letters, digits and symbols are words of their own, so "word###" is two.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[:33] = 0
_KINDS[48:58] = 2
_KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = 1


def _buckets(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    found = arrays.tokens(texts, _KINDS)
    return (found.hashes % np.uint64(BUCKETS)).astype(np.int64), found.docs


def _index_vectors() -> np.ndarray:
    """A sparse vector of NONZERO entries 1 or -1 for every bucket, the same on every machine."""
    out = np.zeros((BUCKETS, DIMENSIONS), np.int64)
    bits = arrays.mix(np.arange(1, BUCKETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for k in range(NONZERO):
        place = (bits >> np.uint64(8 * k)) % np.uint64(DIMENSIONS)
        np.add.at(out, (np.arange(BUCKETS), place.astype(np.int64)), np.where(bits >> np.uint64(40 + k) & np.uint64(1), 1, -1))
    return out


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a partition: for each bucket the index vectors of the words beside its words."""
    index = _index_vectors()
    places = [np.argsort(-np.abs(index), axis=1, kind="stable")[:, k] for k in range(NONZERO)]
    signs = [index[np.arange(BUCKETS), p].astype(np.float64) for p in places]
    totals = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for texts in arrays.slices(batch.column(0)):
            words, docs = _buckets(texts)
            near = docs[1:] == docs[:-1]
            left, right = words[:-1][near], words[1:][near]
            for own, other in ((left, right), (right, left)):
                for place, sign in zip(places, signs):
                    totals += np.bincount(own * DIMENSIONS + place[other], sign[other], minlength=len(totals)) if len(own) else 0
    table = totals.astype(np.int64).reshape(BUCKETS, DIMENSIONS)
    seen = np.flatnonzero(table.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(table[seen, i]) for i in range(DIMENSIONS))], names=["bucket", *(f"v{i}" for i in range(DIMENSIONS))])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all buckets from every document; the driver gets BUCKETS rows at most."""
    names = [f"v{i}" for i in range(DIMENSIONS)]
    schema = ", ".join(["bucket long", *(f"{n} long" for n in names)])
    sums = docs.select(docs[text].cast("string")).mapInArrow(_neighbours, schema).groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names))
    out = np.zeros((BUCKETS, DIMENSIONS))
    for row in sums.collect():
        out[row["bucket"]] = row[1:]
    out = np.sign(out) * np.sqrt(np.abs(out))
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return (out / np.where(norms > 0, norms, 1)).astype(np.float32)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of every text; zeros for texts without words."""
    out = np.zeros((len(column), 2 * DIMENSIONS), np.float32)
    for texts in arrays.slices(column):
        words, docs = _buckets(texts)
        if len(words):
            found, starts = np.unique(docs, return_index=True)
            sizes = np.diff(np.append(starts, len(docs)))[:, None]
            own = vectors[words]
            mean = np.add.reduceat(own, starts) / sizes
            square = np.add.reduceat(own * own, starts) / sizes
            out[texts.first + found] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
    return out


@dataclass(frozen=True)
class Network:
    """Two layers over scaled inputs, and the temperature of the output."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -30, 30)))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        hidden = np.maximum((inputs - self.centre) / self.scale @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias


def train(inputs: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest. At least one row is needed."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    centre, scale = inputs[used].mean(0), inputs[used].std(0) + 1e-4
    x, y = ((inputs - centre) / scale)[used], labels[used].astype(float)
    weights = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        shuffled = random.permutation(len(y))
        for begin in range(0, len(y), BATCH):
            rows = shuffled[begin:begin + BATCH]
            hidden = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (hidden > 0)
            step += 1
            for i, slope in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
                slope = slope + 1e-4 * weights[i]
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope ** 2
                weights[i] = weights[i] - RATE * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    network = Network(centre, scale, weights[0], weights[1], weights[2], float(weights[3][0]))
    if not len(held):
        return network
    logits, truth = network.logits(inputs[held]), labels[held]
    temperatures = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean() for t in temperatures]
    return Network(centre, scale, weights[0], weights[1], weights[2], float(weights[3][0]), float(temperatures[int(np.argmin(loss))]))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> tuple[np.ndarray, Network]:
    """Word vectors of all documents, and a network trained on SAMPLE rows of `labels` (doc_id and a label 0 or 1) at most.

    Rows with null ids or labels, or without a document, are not used. Without any usable row training is an error.
    """
    vectors = word_vectors(docs, text)
    chosen = (labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).dropna().distinct()
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(SAMPLE))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    rows = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("_id"))
    pooled = arrays.with_columns(rows.select("id", "_label", "text"), [F.col("text")], pa.schema([("text", pa.binary())]),
                                 lambda column: [[v.tobytes() for v in pool(column, shared.value)]])
    sample = pooled.orderBy("id", "text").limit(2 * SAMPLE).collect()
    if not sample:
        raise ValueError("no labelled documents to learn from")
    return vectors, train(np.stack([np.frombuffer(r["text"], np.float32) for r in sample]), np.array([r["_label"] for r in sample]))


def score(docs: DataFrame, vectors: np.ndarray, network: Network, text: str = "text") -> DataFrame:
    """Add score, the probability of label 1, from the text alone. Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def run(column: pa.Array) -> list:
        return [shared.value[1].probability(pool(column, shared.value[0]))]

    return arrays.with_columns(docs, [docs[text].cast("string")], pa.schema([("score", pa.float64())]), run)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Number of the fold that an id belongs to: the CRC-32 of its text modulo `folds`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
