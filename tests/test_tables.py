"""Stored-table changes: replace, merge, delete-insert, widen, and runs that stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.sources import tables as TB

SCHEMA = "k string, part string, v int"


def _key(row):
    return tuple((v is not None, v if v is not None else "") for v in row)


def table(spark, path):
    rows = TB.read_table(spark, path, merge_schema=True).select("k", "part", "v").collect()
    return sorted((tuple(r) for r in rows), key=_key)


def files_of(path):
    return {os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}


def seed(spark, path, rows):
    TB.replace_table(spark, spark.createDataFrame(rows, SCHEMA), path, partition_by=["part"])


def test_merge_replaces_matches_inserts_new_and_leaves_other_partitions(spark, scratch):
    path = f"{scratch}/t"
    seed(spark, path, [("a", "p1", 1), ("b", "p1", 2), ("c", "p2", 3)])
    untouched = {f for f in files_of(path) if "part=p2" in f}
    batch = spark.createDataFrame([("a", "p1", 10), ("d", "p1", 4)], SCHEMA)
    TB.merge_by_key(spark, path, batch, ["k"], ["part"])
    assert table(spark, path) == [("a", "p1", 10), ("b", "p1", 2), ("c", "p2", 3), ("d", "p1", 4)]
    assert untouched <= files_of(path)
    TB.merge_by_key(spark, path, batch, ["k"], ["part"])
    assert table(spark, path) == [("a", "p1", 10), ("b", "p1", 2), ("c", "p2", 3), ("d", "p1", 4)]


def test_merge_moves_a_key_to_another_partition(spark, scratch):
    path = f"{scratch}/t"
    seed(spark, path, [("a", "p1", 1), ("b", "p2", 2)])
    TB.merge_by_key(spark, path, spark.createDataFrame([("a", "p2", 5)], SCHEMA), ["k"], ["part"])
    assert table(spark, path) == [("a", "p2", 5), ("b", "p2", 2)]


def test_merge_rejects_repeated_keys_and_leaves_target(spark, scratch):
    path = f"{scratch}/t"
    seed(spark, path, [("a", "p1", 1)])
    with pytest.raises(ValueError):
        TB.merge_by_key(spark, path, spark.createDataFrame([("a", "p1", 2), ("a", "p1", 3)], SCHEMA), ["k"], ["part"])
    assert table(spark, path) == [("a", "p1", 1)]


def test_delete_insert_keeps_null_keys_and_repeats(spark, scratch):
    path = f"{scratch}/t"
    seed(spark, path, [("a", "p1", 1), ("a", "p1", 2), (None, "p1", 3), ("b", "p1", 4)])
    batch = spark.createDataFrame([("a", "p1", 7), ("a", "p1", 7), (None, "p1", 8)], SCHEMA)
    TB.delete_insert(spark, path, batch, ["k"], ["part"])
    assert table(spark, path) == sorted([(None, "p1", 3), (None, "p1", 8), ("a", "p1", 7), ("a", "p1", 7),
                                         ("b", "p1", 4)], key=_key)


def test_partition_emptied_by_change_holds_no_rows(spark, scratch):
    path = f"{scratch}/t"
    seed(spark, path, [("a", "p1", 1), ("b", "p2", 2)])
    TB.merge_by_key(spark, path, spark.createDataFrame([("a", "p2", 9)], SCHEMA), ["k"], ["part"])
    assert spark.read.parquet(f"{path}/part=p1").count() == 0 and table(spark, path) == [("a", "p2", 9), ("b", "p2", 2)]
    TB.merge_by_key(spark, path, spark.createDataFrame([("b", "p1", 3)], SCHEMA), ["k"], ["part"])
    assert table(spark, path) == [("a", "p2", 9), ("b", "p1", 3)]


def test_new_columns_widen_the_table(spark, scratch):
    path = f"{scratch}/w"
    TB.replace_table(spark, spark.createDataFrame([(1, "x")], "a bigint, b string"), path)
    TB.append_new_columns(spark, path, spark.createDataFrame([(2.0, 5.5)], "a double, c double"))
    df = TB.read_table(spark, path, merge_schema=True)
    assert dict(df.dtypes) == {"a": "bigint", "b": "string", "c": "double"}
    assert sorted(tuple(r) for r in df.select("a", "b", "c").collect()) == [(1, "x", None), (2, None, 5.5)]


def test_stopped_rewrite_leaves_the_table_and_can_be_repeated(spark, scratch):
    path = f"{scratch}/t"
    seed(spark, path, [("a", "p1", 1), ("b", "p1", 2), ("c", "p2", 3)])
    change = lambda v: TB.read_table(spark, path).where("part = 'p1'").withColumn("v", v).select("k", "v", "part")
    # The run stops at its last row, after other rows were written.
    broken = change(F.when(F.col("k") == "b", F.raise_error(F.lit("stopped"))).otherwise(7).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        TB.rewrite_partitions(spark, path, broken, ["part"], [{"part": "p1"}])
    assert table(spark, path) == [("a", "p1", 1), ("b", "p1", 2), ("c", "p2", 3)]
    TB.rewrite_partitions(spark, path, change(F.col("v") + 10), ["part"], [{"part": "p1"}])
    assert table(spark, path) == [("a", "p1", 11), ("b", "p1", 12), ("c", "p2", 3)]


def test_table_moved_aside_by_a_stopped_replacement_comes_back(spark, scratch):
    path = f"{scratch}/t"
    seed(spark, path, [("a", "p1", 1)])
    os.rename(path, f"{path}.__old-1")
    assert TB.table_exists(spark, path) and table(spark, path) == [("a", "p1", 1)]


def test_replace_table_validation_failure_keeps_old_table(spark, scratch):
    path = f"{scratch}/r"
    TB.replace_table(spark, spark.range(3), path)

    def refuse(_):
        raise FileNotFoundError("missing month")
    with pytest.raises(FileNotFoundError):
        TB.replace_table(spark, spark.range(10), path, validate=refuse)
    assert spark.read.parquet(path).count() == 3
    assert spark.read.parquet(path).agg(F.max("id")).first()[0] == 2


def test_hexadecimal_ids_are_stored_in_little_more_than_half_their_length(spark, scratch):
    ids = spark.range(0, 50_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("trip_id"))
    TB.replace_table(spark, ids, f"{scratch}/t")
    assert sum(os.path.getsize(f) for f in files_of(f"{scratch}/t")) < 50_000 * 32 * 0.65
