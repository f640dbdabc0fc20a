"""Shards of nearly equal size. All rows here are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.llm import jobs, sampled_shards


def _check(rows, shards):
    """Slots are gapless in each shard; returns the size of every shard."""
    slots, sizes = {}, Counter({s: 0 for s in range(shards)})
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(sizes) == set(range(shards))
    return sizes


def test_documents_are_spread_evenly_and_small_groups_stay_together(spark, scratch):
    draw = random.Random(3)
    texts = [None, "", "é" * 9000] + ["hot text " * 20] * 1500 + [f"pair {i // 2} " * 9 for i in range(600)] + [f"{i} " * draw.randint(1, 300) for i in range(2500)]
    docs = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, shard string").repartition(6).write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.balanced_shards(spark, scratch).collect()
    sizes = _check(rows, 24)
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 24
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(by_id) == len(texts)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert (by_id[i]["size"], by_id[i]["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    assert all(by_id[i]["shard"] == by_id[i + 1]["shard"] for i in range(1503, 2103, 2))
    again = jobs.balanced_shards(spark, scratch).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("rows", [[], [(None, None, 8)], [(1, "same", 12)] * 700, [(i, "same", 12) for i in range(700)]])
def test_repeated_few_and_no_rows(spark, rows):
    given = spark.createDataFrame(rows, "doc_id long, text string, size long")
    found = sampled_shards.assign(given, F.xxhash64("text"), F.xxhash64("doc_id"), F.col("size"), 4).collect()
    sizes = _check(found, 4)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= max(12 * 700 / 4 / 8, 8)


def test_written_shards_hold_all_documents(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}" * (i % 7)) for i in range(200)], "doc_id long, text string")
    sampled_shards.write(docs, f"{scratch}/shards", 3)
    stored = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, stored.select("doc_id", "text").collect())) == sorted(map(tuple, docs.collect())) and stored.select("shard").distinct().count() == 3
