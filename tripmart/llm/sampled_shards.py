"""Shards of nearly equal size, from key ranges whose boundaries come from a sample.

Rows are ordered by a key. A sample in which a row's chance grows with its size gives the quantiles at which the order is cut
into many small ranges. The ranges are measured exactly; any that came out too large is cut again at the quantiles of a denser
sample of its own rows. The shards then take whole ranges, the largest first, each into the shard that is smallest so far.

Rows with the same key are neighbours and share a shard unless they are too large for that together; then they are cut by a
second key, and rows that agree in both are dealt out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import arrays
from tripmart.llm.components import checkpointed

#: Largest size of a range, and of a range of one key, as shares of a shard.
RANGE_SHARE, KEY_SHARE = 1 / 64, 1 / 8
#: Rows drawn for a stretch as large as the largest range, and how many times denser each further sample is.
DRAWN, DENSER = 32, 8
_LOWEST, _HIGHEST = -2**63, 2**63 - 1


def _joined(keys: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Both keys as texts of 16 bytes that sort like them."""
    pairs = np.stack([keys, ties], 1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(pairs.astype(">u8")).view("S16").ravel()


def _in_ranges(rows: DataFrame, cuts: list[tuple[int, int]]) -> DataFrame:
    """Rows with the number of their range: each cut (key, tie) begins a new one."""
    starts = _joined(*np.array(cuts, np.int64).reshape(-1, 2).T)

    def run(keys: pa.Array, ties: pa.Array) -> list:
        return [np.searchsorted(starts, _joined(keys.to_numpy(), ties.to_numpy()), "right")]

    return arrays.with_columns(rows, ["key", "tie"], pa.schema([("range", pa.int64())]), run)


def boundaries(sample: Iterable[tuple[int, int, float]], step: float) -> set[tuple[int, int]]:
    """Cuts of a weighted sample (key, tie, weight) into ranges of about `step`; a heavier row gets a range to itself."""
    cuts, filled = set(), 0.0
    for key, tie, weight in sorted(sample):
        if filled + weight > step:
            cuts.add((key, tie))
            filled = 0.0
        filled += weight
        if weight > step:
            cuts.add((key, min(tie + 1, _HIGHEST)) if tie > _LOWEST else (min(key + 1, _HIGHEST), _LOWEST))
            filled = 0.0
    return cuts


def _measured(rows: DataFrame, *by: str) -> list:
    pair = F.struct("key", "tie")
    return rows.groupBy(*by).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min(pair).alias("low"), F.max(pair).alias("high")).orderBy(*by).collect()


def _dealt(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size: the largest first, always into the smallest shard."""
    loads, out = [(0, shard) for shard in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, out[i] = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], out[i]))
    return out


def assign(records: DataFrame, key: Column, tie: Column, size: Column, shards: int) -> DataFrame:
    """The records with their shard (from 0) and slot (from 0 without gaps in each shard), in place of columns of these names.

    `key` and `tie` are whole numbers; hashes spread well. Rows of the same key stay together up to an eighth of a shard. `size`
    must be above 0. Shards differ by little more than a 64th, unless single rows or keys are larger than that. Repeated rows stay,
    each with a slot of its own. With fewer rows than shards, some shards are empty. The driver gets samples and one row for each
    range; their number depends on that of the shards.
    """
    spark = records.sparkSession
    rows = checkpointed(records.select(F.struct(*(records[f"`{c}`"] for c in records.columns)).alias("row"), key.cast("long").alias("key"), tie.cast("long").alias("tie"),
                                       size.cast("long").alias("size"), F.monotonically_increasing_id().alias("at")))
    measures = rows.select("key", "tie", "size", "at")
    cuts: set[tuple[int, int]] = set()
    density, largest = DRAWN, None
    while True:
        placed = _in_ranges(measures, sorted(cuts))
        ranges = _measured(placed, "range")
        largest = largest or max(1.0, sum(r["size"] for r in ranges) * RANGE_SHARE / shards)
        limit = lambda r: largest if r["low"]["key"] < r["high"]["key"] else largest * KEY_SHARE / RANGE_SHARE
        full = [(r["range"], r["low"]["key"] == r["high"]["key"]) for r in ranges if r["size"] > limit(r) and r["low"] != r["high"]]
        if not full:
            break
        chance = F.col("size") * (density / largest)
        draw = F.xxhash64("key", "tie", F.lit(density)) / 2.0**64 + 0.5
        drawn = (placed.join(F.broadcast(spark.createDataFrame(full, "range long, one_key boolean")), "range").where(draw < chance)
                 .groupBy("range", "key", F.when(F.col("one_key"), F.col("tie")).otherwise(_LOWEST).alias("tie")).agg(F.sum(F.greatest("size", F.lit(largest / density))).alias("weight")))
        samples: dict[int, list] = {}
        for r in drawn.collect():
            samples.setdefault(r["range"], []).append((r["key"], r["tie"], r["weight"]))
        for sample in samples.values():
            cuts |= boundaries(sample, largest / 2)
        density *= DENSER

    parts = [(r["range"], min(r["n"], int(r["size"] / largest) + 1) if r["size"] > limit(r) else 1) for r in ranges]
    cut = sorted(cuts)
    if any(n > 1 for _, n in parts):
        within = lambda placed: (placed.join(F.broadcast(spark.createDataFrame(parts, "range long, parts long")), "range")
                                 .withColumn("part", F.pmod("at", "parts")).drop("parts"))
        ranges = _measured(within(placed), "range", "part")
    else:
        within = lambda placed: placed.withColumn("part", F.lit(0).cast("long"))
        ranges = [{**r.asDict(), "part": 0} for r in ranges]
    taken, filled = [], [0] * shards
    for r, shard in zip(ranges, _dealt([r["size"] for r in ranges], shards)):
        taken.append((r["range"], r["part"], shard, filled[shard]))
        filled[shard] += r["n"]
    placed = within(_in_ranges(rows, cut)).join(F.broadcast(spark.createDataFrame(taken, "range long, part long, shard int, first long")), ["range", "part"])
    order = Window.partitionBy("range", "part").orderBy("key", "tie", "at")
    kept = [F.col("row").getField(c).alias(c) for c in records.columns if c.lower() not in ("shard", "slot")]
    return placed.withColumn("slot", F.col("first") + F.row_number().over(order) - 1).select(*kept, "shard", "slot")


def write(docs: DataFrame, folder: str, shards: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write documents as Parquet, one folder for each shard; equal texts are neighbours."""
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 8
    assign(docs, F.xxhash64(docs[text]), F.xxhash64(docs[doc_id]), size, shards).write.partitionBy("shard").parquet(folder)
