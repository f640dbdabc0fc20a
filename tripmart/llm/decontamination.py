"""Benchmark decontamination: documents that contain a test item, also an edited or paraphrased copy of one.

The word triples of the items are the seeds. A document that has one is compared with the item around
that place: a Smith-Waterman alignment of their words gives the share of the item that the document repeats,
less its edits. Every triple counts, however many documents have it, so widespread copies are found like single ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import arrays
from tripmart.llm.components import checkpointed
from tripmart.operators.relational import bounded_broadcast

SEED_WORDS = 3
#: Least share of an item's words, less edits, that an alignment must reach.
LEAST_SCORE = 0.5
#: Bytes of item texts that are compared with all documents at a time.
BLOCK_BYTES = 32 << 20

_LETTERS = np.ones(256, np.uint8)
_LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 0


@dataclass(frozen=True)
class _Items:
    """Items of one block: word hashes, and their seeds in sorted order beside the item and place of each."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def _words(texts: arrays.Texts) -> arrays.Tokens:
    """Words of letters and digits of texts in small letters. Where a script has no spaces, every character is a word."""
    kind = arrays.looked_up(texts.data, _LETTERS)
    lead = np.flatnonzero(texts.data >= 0xE0)
    lead = lead[lead < len(kind) - 2]
    if len(lead):
        kind = kind.copy()
        first, second = texts.data[lead], texts.data[lead + 1]
        # Typographic quotes, dashes and spaces, and the punctuation of Chinese and Japanese.
        mark = ((first == 0xE2) & (second <= 0x81)) | ((first == 0xE3) & (second == 0x80))
        # Thai and Lao, then kana and Chinese characters. Neighbours get different classes.
        alone = np.flatnonzero(~mark & (((first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)) | ((first >= 0xE3) & (first <= 0xE9))))
        for i in range(3):
            kind[lead[mark] + i] = 0
            kind[lead[alone] + i] = 2 + np.arange(len(alone)) % 2
    return arrays.tokens(texts, kind=kind)


def _small(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.lower("text"))


def _prepare(ids: list, texts: list) -> _Items:
    words, seeds, owners, places = [], [], [], []
    for part in arrays.slices(pa.array(texts, pa.string())):
        found = _words(part)
        hashes, first = arrays.windows(found, SEED_WORDS)
        begins = np.searchsorted(found.docs, np.arange(len(part) + 1))
        words += [found.hashes[a:b] for a, b in zip(begins[:-1], begins[1:])]
        seeds.append(hashes)
        owners.append(found.docs[first] + part.first)
        places.append(first - begins[found.docs[first]])
    seeds, owners, places = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (seeds, owners, places))
    order = np.argsort(seeds, kind="stable")
    return _Items(ids, words, seeds[order], owners[order], places[order])


def _matches(found: arrays.Tokens, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of documents that are seeds: index of the first word, and the range of equal entries in the sorted seeds."""
    hashes, first = arrays.windows(found, SEED_WORDS)
    low = np.searchsorted(seeds, hashes)
    hit = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == hashes)
    return first[hit], low[hit], np.searchsorted(seeds, hashes[hit], "right")


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score (match 1, mismatch and gap -1/2) as a share of the item's words, and where in `words` the alignment ends."""
    steps = np.arange(len(words) + 1) / 2
    row = np.zeros(len(words) + 1)
    best, end = 0.0, 0
    for word in item:
        new = np.maximum(row - 0.5, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, 1.0, -0.5))
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best / max(len(item), 1), end


def _search(texts: arrays.Texts, items: _Items, least: float) -> Iterator[tuple[int, int, float, int]]:
    """Document index, item index, best score and word at which it ends, for every pair that reaches `least`."""
    found = _words(texts)
    if not len(items.seeds):
        return
    first, low, high = _matches(found, items.seeds)
    if not len(first):
        return
    repeats = high - low
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(repeats)[:-1]]), repeats) + np.arange(repeats.sum())
    word = np.repeat(first, repeats)
    doc, item = found.docs[word], items.owners[entry]
    sizes = np.array([len(w) for w in items.words])
    begins = np.searchsorted(found.docs, np.arange(len(texts) + 1))
    # Seeds on about the same diagonal belong to one alignment.
    start = word - items.places[entry]
    cells = np.unique(np.stack([doc, item, start // np.maximum(sizes[item] // 2, 1)], 1), axis=0)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for d, i, cell in cells.tolist():
        size, step = int(sizes[i]), max(int(sizes[i]) // 2, 1)
        a, b = max(begins[d], cell * step - size // 4), min(begins[d + 1], (cell + 1) * step + size + size // 4)
        region = found.hashes[a:b]
        if np.isin(items.words[i], region).sum() < least * size:
            continue
        score, end = align(items.words[i], region)
        if score >= least and score > best.get((d, i), (0.0, 0))[0]:
            best[d, i] = (score, int(a - begins[d]) + end)
    for (d, i), (score, end) in best.items():
        yield d, i, score, end


def find(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
         item_text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """Pairs of documents and the test items that they contain: doc_id, text_hash, item_id, score (1: word for word) and last_word.

    Items of fewer than SEED_WORDS words, null and empty texts match nothing. Repeated rows give repeated pairs. Items are taken in
    blocks of BLOCK_BYTES, each against all documents.
    """
    source = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    items = benchmark.select(benchmark[item_id].alias("item"), benchmark[item_text].cast("string").alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    items = _small(items)
    blocks = total // BLOCK_BYTES + 1
    id_type, item_type = source.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {id_type}, text_hash long, item {item_type}, score double, last_word long"
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        prepared = _prepare([r["item"] for r in rows], [r["text"] for r in rows])
        if len(prepared.seeds):
            results.append(_pairs(source, prepared, least, schema))
    found = results[0] if results else docs.sparkSession.createDataFrame([], schema)
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select(F.col("id").alias(doc_id), "text_hash", F.col("item").alias(item_id), "score", "last_word")


def _pairs(source: DataFrame, items: _Items, least: float, schema: str) -> DataFrame:
    shared = source.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for texts in arrays.slices(batch.column(2)):
                for d, i, score, end in _search(texts, shared.value, least):
                    rows.append(texts.first + d)
                    found.append((shared.value.ids[i], score, end))
            taken = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            items_, scores, ends = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(items_, pa.array(shared.value.ids).type), pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
                                             names=["id", "text_hash", "item", "score", "last_word"])

    return source.select("id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.lower("text")).mapInArrow(run, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that contain no test item."""
    leaks = find(docs, benchmark, doc_id, text).select(F.col(doc_id).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    hashed = F.xxhash64(F.coalesce(docs[text].cast("string"), F.lit("")))
    return docs.join(bounded_broadcast(checkpointed(leaks), 2_000_000), hashed.eqNullSafe(F.col("_hash")) & docs[doc_id].eqNullSafe(F.col("_id")), "left_anti")
