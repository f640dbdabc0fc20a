"""Join of near-duplicate documents: all pairs whose sets of word shingles have a Jaccard similarity of at least 0.8.

The join follows chosen paths. Every set keeps a few of its shingles, sampled by a hash that all sets
share, and goes to the bucket of each; two similar sets are likely to keep a common shingle. A bucket
that is too large (a passage that many documents quote) is split again on further shared shingles,
a small one is compared exactly, all sets against all. Sets whose sketches resemble no other in the bucket leave it first.
Independent runs repeat this until a pair at the threshold is found with the wanted probability.

Documents with equal sets are one class from the start, so copies never meet each other. Inside a
bucket the comparison yields a count of links for each set and its smallest neighbour, not pairs; a pair
that meets in several buckets counts in the first of them. Thousands of edited copies of one text meet in many large buckets with
nearly the same members: those buckets are one, and as no shingle can split it, it is compared in blocks, one task for every two
blocks. Small buckets with the same members are one, too.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm import arrays
from tripmart.llm.components import checkpointed, connected
from tripmart.operators.relational import bounded_broadcast

SHINGLE_WORDS = 5
#: Similarity in percent: whole numbers keep the comparison exact.
THRESHOLD_PERCENT = 80
RECALL = 0.999
#: Sets in a bucket that is compared at once, and how often a larger bucket is split on further shingles.
BUCKET_SETS = 1000
DEPTH = 3
#: Smallest shingle hashes of a set that stand for it in a first look, and the share of them (in percent) that two sets must have in
#: common to be compared. Two sets at the threshold share about 80 percent; fewer than 30 have a chance of 3 in a million.
SKETCH, LEAST_PERCENT = 16, 30
#: Largest list of buckets, in entries of 16 bytes, that is sent to every task.
BROADCAST_ENTRIES = 3_000_000


def runs_for(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold shared a bucket with probability `recall`, even at the last depth."""
    # A set that contains the other shares one kept shingle with it on average; sets of equal size share more.
    found = 1.0
    for _ in range(depth):
        found = 1 - math.exp(-found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def shingle_sets(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every document end to end, and their offsets.

    A text of fewer words than a shingle has one shingle of all its words; a text without words has none.
    """
    words = arrays.tokens(texts)
    counts = np.bincount(words.docs, minlength=len(texts))
    values, first = arrays.windows(words, SHINGLE_WORDS)
    parts, owners = [values], [words.docs[first]]
    for n in range(1, SHINGLE_WORDS):
        short, first = arrays.windows(words, n)
        whole = counts[words.docs[first]] == n
        parts.append(short[whole])
        owners.append(words.docs[first][whole])
    values, owners = np.concatenate(parts), np.concatenate(owners)
    if (counts[counts > 0] < SHINGLE_WORDS).any():
        order = np.argsort(owners, kind="stable")
        values, owners = values[order], owners[order]
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(texts)))])
    for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        values[begin:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[new], np.concatenate([[0], np.cumsum(np.bincount(owners[new], minlength=len(texts)))])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _set_ids(values: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """128-bit hash of each set; null for an empty one."""
    halves = np.stack([_sums(arrays.mix(values ^ np.uint64(s)), offsets) for s in (0x51ED270B, 0xA0761D64)], 1)
    flat = halves.tobytes()
    return [flat[16 * i:16 * i + 16] if size else None for i, size in enumerate(np.diff(offsets))]


def _limits(sizes: np.ndarray) -> np.ndarray:
    """Hash values below which a set of each size keeps a shingle: 1 / (threshold * size) of them on average."""
    return np.minimum(100 / (THRESHOLD_PERCENT * np.maximum(sizes, 1)) * 2.0**64, 2.0**64 - 2048).astype(np.uint64)


def _choose(values: np.ndarray, limits: np.ndarray, path: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles a set keeps on its path, and the path that each leads to."""
    draw = (values ^ path) * np.uint64(0x9FB21C651E98DF25)
    kept = np.flatnonzero(draw < limits)
    return kept, arrays.mix(draw[kept] ^ path)


def _signatures(docs: DataFrame, runs: int) -> DataFrame:
    """Columns id and text_hash with the set id of every document and the buckets of its first level."""
    seeds = arrays.mix(np.arange(1, runs + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def run(column: pa.Array) -> list:
        ids: list[bytes | None] = []
        sketches: list[bytes] = []
        paths, counts = [], []
        for texts in arrays.slices(column):
            values, offsets = shingle_sets(texts)
            ids += _set_ids(values, offsets)
            sketches += [values[a:min(b, a + SKETCH)].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            sizes = np.diff(offsets)
            owners = np.repeat(np.arange(len(texts)), sizes)
            limits = _limits(sizes)[owners]
            found = [_choose(values, limits, seed) for seed in seeds]
            owner = owners[np.concatenate([k for k, _ in found])]
            path = np.concatenate([p for _, p in found])
            paths.append(path[np.argsort(owner, kind="stable")])
            counts.append(np.bincount(owner, minlength=len(texts)))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
        flat = np.concatenate(paths).view(np.int64) if paths else np.zeros(0, np.int64)
        return [pa.array(ids, pa.binary()), pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]

    added = pa.schema([("set_id", pa.binary()), ("sketch", pa.binary()), ("paths", pa.list_(pa.int64()))])
    return arrays.with_columns(docs, ["text"], added, run, drop=["text"])


def _sets(docs: DataFrame) -> DataFrame:
    """The documents with their shingle hashes in place of the text."""

    def run(column: pa.Array) -> list:
        sets: list[bytes] = []
        for texts in arrays.slices(column):
            values, offsets = shingle_sets(texts)
            sets += [values[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return [pa.array(sets, pa.binary())]

    return arrays.with_columns(docs, ["text"], pa.schema([("shingles", pa.binary())]), run, drop=["text"])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows runs, n, set_id, shingles: the paths on which each set leaves its bucket of n sets, for every path in `runs` that led to it."""
    for batch in batches:
        for runs, n, set_id, shingles in zip(*(c.to_pylist() for c in batch.columns)):
            values = np.frombuffer(shingles, np.uint64)
            limits = _limits(np.array([len(values)]))
            onward = np.concatenate([_choose(values, limits, path)[1] for path in np.array(runs, np.int64).view(np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(onward.view(np.int64)), pa.array([set_id] * len(onward), pa.binary()), pa.array([n] * len(onward), pa.int64())],
                                             names=["path", "set_id", "whole"])


def _sizes(level: DataFrame) -> DataFrame:
    """Size of every bucket of at least two sets, and a hash of its members."""
    return level.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members")).where("n > 1")


def _shared(level: DataFrame, sizes: DataFrame, apart: bool = False) -> DataFrame:
    """Buckets with their sizes; of several with the same members only one. `apart` keeps those above BUCKET_SETS, which are to be split.

    The sets of one template keep or lose all their common shingles together, so each bucket is split on its own path: only
    independent splits make up for a loss.
    """
    own = F.when(F.lit(apart) & (F.col("n") > BUCKET_SETS), F.col("path"))
    return level.join(sizes.groupBy("n", "members", own.alias("own")).agg(F.min("path").alias("path")).select("path", "n"), "path")


def _merged(level: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows path, into, n: every bucket above BUCKET_SETS, the bucket that it becomes a part of, and the number of sets there.

    A bucket joins the first bucket of most of its sets if the two share at least half of the larger one.
    """
    large = level.join(sizes.where(F.col("n") > BUCKET_SETS).select("path", "n"), "path")
    listed = large.groupBy("set_id").agg(F.collect_list(F.struct("path", "n")).alias("all"))
    rows = checkpointed(listed.select("set_id", F.array_min("all").alias("least"), F.explode("all").alias("own")))
    both = rows.groupBy("own", "least").agg(F.count(F.lit(1)).alias("both")).where(2 * F.col("both") >= F.greatest("own.n", "least.n"))
    into = both.groupBy("own").agg(F.min("least.path").alias("into"))
    placed = rows.join(into, "own", "left").select("own.path", F.coalesce("into", "own.path").alias("into"), "set_id")
    sets = placed.groupBy("into").agg(F.countDistinct("set_id").alias("n"))
    return checkpointed(placed.select("path", "into").distinct().join(sets, "into").select("path", "into", "n"))


def _intersections(members: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with all, by products of 0/1 matrices over the values that sets share."""
    sizes = [len(m) for m in members]
    values, column, counts = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(members)), sizes)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(members), len(members)), np.float32)
    step = max(1, min(8192, int(shared.sum())))
    for begin in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [begin, begin + step])
        block = np.zeros((len(members), step), np.float32)
        block[row[a:b], column[a:b] - begin] = 1
        out += block @ block.T
    return out


def _resemble(path: int, left: int, right: int, rows: list[tuple]) -> tuple[list[int], list[bytes], list[int]]:
    """The bucket, the sets in it, or in two blocks of it, whose sketch resembles that of another set, and how many each resembles.

    Two sets that share several buckets are compared in the first small one, so they don't count here if that is elsewhere.
    """
    ids, blocks, sketches, small = zip(*rows)
    members = [np.frombuffer(x, np.uint64) for x in sketches]
    sizes = np.array([len(m) for m in members])
    near = 100 * _intersections(members) >= LEAST_PERCENT * np.minimum(sizes[:, None], sizes[None, :])
    np.fill_diagonal(near, False)
    if near.any():
        own = path in small[0]
        near &= _intersections([np.array([p for p in x if not own or p < path], np.int64) for x in small]) == 0
    if left != right:
        block = np.array(blocks)
        near &= block[:, None] != block[None, :]
    alike = near.sum(1)
    kept = np.flatnonzero(alike)
    return [path] * len(kept), [ids[i] for i in kept], alike[kept].tolist()


def _compare(path: int, left: int, right: int, rows: list[tuple]) -> tuple[list[bytes], list[int], list[bytes]]:
    """Links of the sets in one bucket, or between two blocks of it, and the smallest set each is connected with there."""
    ids, blocks, shingles, copies, buckets = zip(*sorted({row[0]: row for row in rows}.values()))
    members = [np.frombuffer(x, np.uint64) for x in shingles]
    sizes = np.array([len(m) for m in members])
    common = _intersections(members)
    near = (100 + THRESHOLD_PERCENT) * common.astype(np.int32) >= THRESHOLD_PERCENT * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(near, False)
    if left != right:
        block = np.array(blocks)
        near &= block[:, None] != block[None, :]
    linked = np.flatnonzero(near.any(1))
    if not len(linked):
        return [], [], []
    counted = near & (_intersections([np.array([p for p in x if p < path], np.int64) for x in buckets]) == 0)
    label = np.arange(len(ids))
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], len(ids)).min(1))
        if (lower == label).all():
            break
        label = lower
    links = counted @ np.array(copies)
    return [ids[i] for i in linked], links[linked].tolist(), [ids[label[i]] for i in linked]


def _in_buckets(rows: DataFrame, columns: list[str], compare: Callable[..., tuple], schema: pa.Schema) -> DataFrame:
    """What `compare` finds in every bucket (path, n) of `rows`; a bucket above BUCKET_SETS is compared in blocks of about that size."""
    blocks = F.ceil(F.col("n") / BUCKET_SETS).cast("int")
    key = ["path", "left", "right"]
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, own = None, []

        def emit(found: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(f, t.type) for f, t in zip(found, schema)], names=schema.names)

        for batch in batches:
            out: list[list] = [[] for _ in schema]
            for path, left, right, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != (path, left, right):
                    if len(own) > 1:
                        for total, part in zip(out, compare(*bucket, own)):
                            total += part
                    bucket, own = (path, left, right), []
                own.append(tuple(row))
            yield emit(out)
        if len(own) > 1:
            yield emit(compare(*bucket, own))

    return dealt.select(*key, "set_id", "block", *columns).repartition(*key).sortWithinPartitions(*key).mapInArrow(run, from_arrow_schema(schema))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, text_hash, class_id, n_links, n_copies and whether it is first of its class.

    n_copies: documents with the same shingles, itself included. n_links: other documents at the threshold or above, those copies
    among them. class_id: smallest id of the documents that links connect with it. Null, empty and blank texts link with nothing
    and are their own class. Null ids are allowed; a class has a null id only if all its documents do. Repeated rows are copies.
    first marks the smallest (id, text_hash) of a class, on every repetition of that row.
    """
    source = docs.select(docs[doc_id].alias("id"), F.xxhash64(F.coalesce(docs[text].cast("string"), F.lit(""))).alias("text_hash"),
                         docs[text].cast("string").alias("text"))
    signatures = checkpointed(_signatures(source, runs_for(RECALL)))
    one = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    classes = (signatures.where("set_id IS NOT NULL").groupBy("set_id")
               .agg(F.min(one).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("paths").alias("paths"), F.first("sketch").alias("sketch")))
    level = classes.select("set_id", F.explode("paths").alias("path"))
    sizes = checkpointed(_sizes(level))
    merged = _merged(level, sizes)
    same = sizes.where(F.col("n") <= BUCKET_SETS).groupBy("n", "members").agg(F.min("path").alias("path"))
    places = merged.unionByName(same.select("path", F.col("path").alias("into"), "n"))
    met = (level.join(places, "path").groupBy("set_id").agg(F.collect_set(F.struct(F.col("into").alias("path"), "n")).alias("all"))
           .join(classes.select("set_id", "sketch"), "set_id"))
    small = F.transform(F.filter("all", lambda b: b["n"] <= BUCKET_SETS), lambda b: b["path"])
    met = met.select("set_id", "sketch", small.alias("small"), F.explode("all").alias("one")).select("set_id", "sketch", "small", "one.path", "one.n")
    alike = _in_buckets(met, ["sketch", "small"], _resemble, pa.schema([("path", pa.int64()), ("set_id", pa.binary()), ("alike", pa.int64())]))
    alike = checkpointed(alike.groupBy("path", "set_id").agg(F.sum("alike").alias("alike")))
    buckets = checkpointed(_shared(alike, _sizes(alike), apart=True))
    wanted = checkpointed(buckets.select("set_id").distinct().join(classes.select("set_id", "copies", "first"), "set_id")
                          .select("set_id", "copies", F.col("first.id").alias("one_id"), F.col("first.text_hash").alias("one_hash")))
    chosen = source.join(bounded_broadcast(wanted, 2_000_000), source["text_hash"].eqNullSafe(F.col("one_hash")) & source["id"].eqNullSafe(F.col("one_id")))
    sets = checkpointed(_sets(chosen.select("set_id", "copies", "text")))

    # Where half of all pairs resemble each other, a split could save no more than half of the comparisons.
    close = buckets.where(F.col("n") > BUCKET_SETS).groupBy("path", "n").agg(F.sum("alike").alias("alike")).where("2 * alike >= n * n").select("path", F.lit(True).alias("close"))
    buckets = buckets.join(close, "path", "left").select("path", "set_id", "n", (F.col("close").isNotNull() | (F.col("n") <= BUCKET_SETS)).alias("ready"))
    final = buckets.where("ready").drop("ready")
    runs = merged.groupBy(F.col("into").alias("path")).agg(F.collect_list("path").alias("runs"))
    large = buckets.where("NOT ready").join(runs, "path")
    whole = large.select("path", "set_id").limit(0)
    for _ in range(DEPTH - 1):
        if large.isEmpty():
            break
        onward = large.select("runs", "n", "set_id").join(sets.select("set_id", "shingles"), "set_id").select("runs", "n", "set_id", "shingles")
        level = checkpointed(onward.mapInArrow(_split, "path long, set_id binary, whole long"))
        split = checkpointed(_shared(level, _sizes(level), apart=True))
        small, undivided = F.col("n") <= BUCKET_SETS, F.col("n") == F.col("whole")
        final = final.unionByName(split.where(small).drop("whole"))
        whole = whole.unionByName(split.where(~small & undivided).select("path", "set_id"))
        large = split.where(~small & ~undivided).withColumn("runs", F.array("path"))
    whole = whole.unionByName(large.select("path", "set_id"))
    final = final.unionByName(_shared(whole, _sizes(whole)))

    found = checkpointed(_compared(final, sets))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = connected(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    grouped = (classes.select("set_id", "first", "copies").join(links, "set_id", "left").join(joined.select(F.col("a").alias("set_id"), "root"), "set_id", "left")
               .where("copies > 1 OR links IS NOT NULL").withColumn("root", F.coalesce("root", "set_id")))
    heads = grouped.groupBy("root").agg(F.min("first").alias("head"))
    members = grouped.join(heads, "root").select("set_id", "copies", "links", "head")
    alone = F.col("head").isNull()
    return signatures.select("id", "text_hash", "set_id").join(members, "set_id", "left").select(
        F.col("id").alias(doc_id), "text_hash",
        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        F.when(alone, 0).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
        (alone | (F.col("id").eqNullSafe(F.col("head.id")) & (F.col("text_hash") == F.col("head.text_hash")))).alias("first"))


def _compared(final: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the sets of every bucket exactly."""
    listed = checkpointed(final.groupBy("set_id").agg(F.collect_list(F.struct("path", "n")).alias("all")))
    entries = listed.agg(F.sum(F.size("all") + 2)).first()[0] or 0
    rows = (sets.join(F.broadcast(listed) if entries <= BROADCAST_ENTRIES else listed, "set_id")
            .select("set_id", "shingles", "copies", F.col("all.path").alias("buckets"), F.explode("all").alias("one"))
            .select("set_id", "shingles", "copies", "buckets", "one.path", "one.n"))
    found = pa.schema([("set_id", pa.binary()), ("links", pa.int64()), ("root", pa.binary())])
    return _in_buckets(rows, ["shingles", "copies", "buckets"], _compare, found)


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of every class the one with the smallest id stays, once.

    Documents that resemble no other stay as they are, and so do all with null, empty or blank texts.
    """
    judged = similar_documents(docs, doc_id, text).where("NOT first OR n_copies > 1")
    fate = checkpointed(judged.groupBy(F.col(doc_id).alias("_id"), F.col("text_hash").alias("_hash")).agg(F.bool_and("first").alias("_first")))
    hashed: Column = F.xxhash64(F.coalesce(docs[text].cast("string"), F.lit("")))
    marked = docs.join(bounded_broadcast(fate, 2_000_000), hashed.eqNullSafe(F.col("_hash")) & docs[doc_id].eqNullSafe(F.col("_id")), "left")
    once = marked.where("_first").dropDuplicates(["_id", "_hash"])
    return marked.where("_first IS NULL").unionByName(once).select(*(marked[f"`{c}`"] for c in docs.columns))
