"""Merkle manifest of a data set: one digest for all rows, and for every row a proof that it belongs to them.

The leaves of each tree stand in order; every 8 neighbouring nodes have one parent, whose digest is that of their digests, until
one node remains. The roots of the trees are the leaves of one more tree. The manifest stores each node once as a record from its
digest to those of its children. A request for a leaf goes down from the root: the digits of the leaf's rank to the base of 8
choose the child in each record, and the children not chosen are what the proof needs. Read upwards, they lead back to the root.

Trees are stored and searched in segments of up to 4096 leaves, each within one task, so that trees of any size spread over
the cluster. What a request gathers above its segment is gathered once for the segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.components import checkpointed

#: A node has up to 2**DIGIT children, a segment LEVELS levels of nodes above its leaves.
DIGIT, LEVELS = 3, 4
WIDTH = 1 << DIGIT
PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
ROOTS = T.ArrayType(T.StringType())
_RECORDS = "tree string, segment long, size long, top boolean, digest string, children array<string>"


def leaf(*fields: Column) -> Column:
    """Digest of a row: every field as its length in bytes, a colon and its value as text, or a dash for a null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root to which a path leads from a leaf's digest."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests of a path, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _parent(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _height(leaves: int) -> int:
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // WIDTH), height + 1
    return height


def _segment(nodes: pa.Table, levels: int) -> pa.Table:
    """Records of all nodes above the leaves of one segment; the topmost is marked. A tree's only leaf is a record without children."""
    size = nodes["size"][0].as_py()
    row = nodes["digest"].take(pa.array(np.argsort(nodes["rank"].to_numpy()))).to_pylist()
    digests, children = [], []
    for _ in range(min(_height(size), levels)):
        groups = [row[i:i + WIDTH] for i in range(0, len(row), WIDTH)]
        row = [_parent(g) for g in groups]
        digests += row
        children += groups
    if not digests:
        digests, children = row, [None]
    n = len(digests)
    return pa.table({"tree": pa.array([nodes["tree"][0].as_py()] * n, pa.string()), "segment": pa.array([nodes["segment"][0].as_py()] * n, pa.int64()), "size": pa.array([size] * n, pa.int64()),
                     "top": [False] * (n - 1) + [True], "digest": digests, "children": pa.array(children, pa.list_(pa.string()))})


def _descend(top: str, records: dict[str, list[str]], rank: int, height: int) -> list[tuple[str, str]]:
    """Children not chosen on the way from `top` to the leaf of a rank: those before and after the chosen one, from the leaf up."""
    node, found = top, []
    for level in reversed(range(height)):
        children, place = records[node], rank >> DIGIT * level & WIDTH - 1
        found.append(("".join(children[:place]), "".join(children[place + 1:])))
        node = children[place]
    return found[::-1]


def _answer(known: pa.Table, asked: pa.Table, levels: int) -> pa.Table:
    """Paths of the requests in one segment. `known` holds its records and one row with the path from its top to the root."""
    rows = known.select(["top", "size", "digest", "children", "path", "roots"]).to_pylist()
    above = next(r for r in rows if r["path"] is not None)
    top = next(r for r in rows if r["top"])
    records = {r["digest"]: r["children"] for r in rows if r["digest"] is not None}
    upper, height = [(p["before"], p["after"]) for p in above["path"]], min(_height(top["size"]), levels)
    paths = [_descend(top["digest"], records, rank, height) + upper for rank in asked["rank"].to_pylist()]
    pairs = pa.StructArray.from_arrays([pa.array([level[side] for path in paths for level in path], pa.string()) for side in (0, 1)], names=["before", "after"])
    offsets = pa.array(np.arange(len(paths) + 1) * (height + len(upper)), pa.int32())
    return asked.drop_columns("segment").append_column("path", pa.ListArray.from_arrays(offsets, pairs)).append_column("roots", pa.array([above["roots"]] * len(paths), pa.list_(pa.string())))


@dataclass
class Forest:
    """Trees as records from digests to children; each step holds the segments above the tops of the step before."""

    steps: list[DataFrame]
    levels: int

    @property
    def _leaves(self) -> int:
        return 1 << DIGIT * self.levels

    def ended(self, step: int) -> DataFrame:
        """Records of the roots of the trees that end with a step."""
        return self.steps[step].where(f"top AND size <= {self._leaves}")

    def tops(self, step: int) -> DataFrame:
        """Tops of a step's segments as leaves of the next step, for trees that go on."""
        return (self.steps[step].where(f"top AND size > {self._leaves}")
                .select("tree", F.col("segment").alias("rank"), F.ceil(F.col("size") / self._leaves).alias("size"), "digest"))

    def grow(self, leaves: DataFrame) -> None:
        """Add the step above some leaves (tree, rank, size, digest)."""
        levels = self.levels
        segments = leaves.withColumn("segment", F.shiftright("rank", DIGIT * levels)).groupBy("tree", "segment")
        self.steps.append(checkpointed(segments.applyInArrow(lambda nodes: _segment(nodes, levels), _RECORDS)))

    def roots(self) -> DataFrame:
        """Rows tree, digest."""
        parts = [self.ended(step).select("tree", "digest") for step in range(len(self.steps))]
        for part in parts[1:]:
            parts[0] = parts[0].unionByName(part)
        return parts[0]

    def paths(self, leaves: DataFrame, above: DataFrame) -> DataFrame:
        """Leaves (tree, rank, row) with their path and roots. `above` has the path and the roots above each tree's root."""
        found, levels = None, self.levels
        for step in reversed(range(len(self.steps))):
            known = (self.ended(step).select("tree", "segment", "digest").join(above, "tree")
                     .select("tree", "segment", "path", F.concat("roots", F.array("digest")).alias("roots")))
            if found is not None:
                known = known.unionByName(found.select("tree", F.col("rank").alias("segment"), "path", "roots"))
            asked = self.tops(step - 1).select("tree", "rank") if step else leaves
            schema = T.StructType([*asked.schema.fields, T.StructField("path", PATH), T.StructField("roots", ROOTS)])
            asked = asked.withColumn("segment", F.shiftright("rank", DIGIT * levels))
            found = (self.steps[step].unionByName(known, allowMissingColumns=True).groupBy("tree", "segment").cogroup(asked.groupBy("tree", "segment"))
                     .applyInArrow(lambda k, a: _answer(k, a, levels).select(schema.names), schema))
        return found


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, place, digest, row) with their rank by place in their tree and the tree's size.

    The leaves are sorted over all partitions; only the number of leaves that each partition has of a tree is summed up.
    """
    order = ["tree", "place", "digest"]
    sorted_leaves = checkpointed(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    runs = sorted_leaves.groupBy("tree", part).agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return sorted_leaves.select("*", part).join(runs, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("rank"), "size", "digest", "row")


def _grown(leaves: DataFrame, levels: int) -> Forest:
    """Trees over ranked leaves."""
    forest = Forest([], levels)
    while not forest.steps or not leaves.isEmpty():
        forest.grow(leaves.select("tree", "rank", "size", "digest"))
        leaves = forest.tops(-1)
    return forest


@dataclass
class Manifest:
    """A stored manifest: the trees, the tree of their roots, and the ranked leaves of both."""

    trees: Forest
    top: Forest
    leaves: DataFrame
    tree_roots: DataFrame

    def records(self) -> DataFrame:
        """Digests and those of their children; a digest that stands for several equal nodes occurs as often."""
        parts = [s.where("children IS NOT NULL").select("digest", "children") for s in [*self.trees.steps, *self.top.steps]]
        for part in parts[1:]:
            parts[0] = parts[0].unionByName(part)
        return parts[0]

    def proofs(self, wanted: Column | None = None) -> DataFrame:
        """The rows given to `build` (all, or those for which `wanted` holds) as column row, with their path, subroot and root."""
        none = self.top.roots().select("tree", F.array().cast(PATH).alias("path"), F.array().cast(ROOTS).alias("roots"))
        above = self.top.paths(self.tree_roots, none).select("row.tree", "path", "roots")
        leaves = self.leaves.select("tree", "rank", "row")
        found = self.trees.paths(leaves if wanted is None else leaves.where(wanted), above)
        return found.select("row", "path", F.col("roots")[1].alias("subroot"), F.col("roots")[0].alias("root"))


def build(rows: DataFrame, tree: str, order: str, digest: str, levels: int = LEVELS) -> Manifest:
    """Build the manifest of rows that carry their own digest: one tree for each value of `tree`, leaves by ascending `order`.

    A null is a value of its own and comes first, in both columns. Rows with the same order follow each other by digest, and
    repeated rows are leaves of their own. Without rows there are no trees, and no root. `levels` sets the size of a segment, not the result.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), rows[tree].cast("string")), F.lit("")).alias("tree"), rows[order].alias("place"), rows[digest].alias("digest"),
                         F.struct(*(rows[f"`{c}`"] for c in rows.columns)).alias("row"))
    ranked = _ranked(checkpointed(leaves))
    trees = _grown(ranked, levels)
    roots = trees.roots().select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree").alias("row"))
    tree_roots = _ranked(roots)
    return Manifest(trees, _grown(tree_roots, levels), ranked, tree_roots.select("tree", "rank", "row"))
