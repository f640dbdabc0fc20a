"""Stored tables on plain Parquet folders: replace, append, widen, and rewrite
only the partitions a change touches.

Parquet has no MERGE or DELETE, so a keyed or windowed change computes the new
content of the touched partitions (old rows that survive plus the batch) and
Spark overwrites exactly these partitions. Spark writes all of the new content
before it takes any old file away, so the content may come from the table
itself, and a run that stops earlier leaves the table as it was. Only a stop in
the moment in which Spark moves finished partitions into place can leave one of
them missing. A window or a full load that is run again restores it. After a
keyed change, its rows are still in the ``.spark-staging-…`` folder below the
table and have to be moved back by hand.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code
works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import relational as R

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Trip ids are hexadecimal text, which Spark's default (snappy) stores at nearly full length.
COMPRESSION = "zstd"


# ---------------------------------------------------------------- file system


class Storage:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._jvm, self._conf = jvm, conf
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(conf)

    def p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.p(path))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self.p(path))

    def rename(self, src: str, dst: str) -> None:
        parent = self.p(dst).getParent()
        if parent is not None and not self.fs.exists(parent):
            self.fs.mkdirs(parent)
        if not self.fs.rename(self.p(src), self.p(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete(self, path: str) -> None:
        self.fs.delete(self.p(path), True)

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self.p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    def files(self, path: str) -> list[str]:
        """Files that a path stands for: itself, those in a folder, or those that fit a pattern. Hidden ones are left out."""
        found = self.fs.globStatus(self.p(path))
        if not found:
            raise FileNotFoundError(path)
        inside = [s for f in found for s in (self.fs.listStatus(f.getPath()) if f.isDirectory() else [f])]
        return [s.getPath().toString() for s in inside if s.isFile() and s.getPath().getName()[0] not in "._"]

    def first_line(self, path: str) -> str | None:
        """First line of a text file, unpacked if its name has the ending of a compressed one; None if it is empty."""
        stream = self.fs.open(self.p(path))
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(self._conf).getCodec(self.p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    def data_files(self, folder: str) -> set[str]:
        """Names of the data files in a folder; none if there is no such folder."""
        if not self.exists(folder):
            return set()
        return {s.getPath().getName() for s in self.fs.listStatus(self.p(folder)) if s.getPath().getName()[0] not in "._"}

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.p(path)) if s.isDirectory()]


# ---------------------------------------------------------------- work folders


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints; jobs store their tables below it."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store tables")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder."""
    return f"{work_root(spark)}/tripmart/{job}/{uuid.uuid4().hex}"


# ---------------------------------------------------------------- plain writes


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing data."""
    df.createOrReplaceTempView(name)
    return df


def replace_table(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  validate: Callable[[str], None] | None = None) -> None:
    """Create or replace the table at ``path`` with ``df``.

    The new data is written beside the table first, so ``df`` may read the
    table it replaces, and a stop mid-write leaves the old table whole.
    ``validate`` sees the written copy before the swap; if it raises, the
    copy is removed and the stored table stays as it was. After a stop between
    the two moves of the swap, the next use of the table puts the old one back.
    """
    fs = Storage(spark, path)
    _restore(fs, path)
    staging = f"{path}.__staging-{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    if validate is not None:
        try:
            validate(staging)
        except Exception:
            fs.delete(staging)
            raise
    old = f"{path}.__old-{uuid.uuid4().hex}"
    had_old = fs.exists(path)
    if had_old:
        fs.rename(path, old)
    fs.rename(staging, path)
    if had_old:
        fs.delete(old)


def _restore(fs: Storage, path: str) -> None:
    """Put back a table that a stopped replacement had moved aside."""
    if fs.exists(path):
        return
    name = fs.p(path).getName()
    parent = path.rstrip("/").rsplit("/", 1)[0]
    aside = [d for d in fs.list_dirs(parent) if d.startswith(f"{name}.__old-")]
    if aside:
        fs.rename(f"{parent}/{aside[0]}", path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Insert rows without touching existing ones."""
    writer = df.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False, schema=None) -> DataFrame:
    """A stored table.

    With ``schema`` (columns and partition columns), a table that holds no
    rows yet reads as empty instead of failing to infer its columns.
    """
    _restore(Storage(spark, path), path)
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if schema is not None:
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs = Storage(spark, path)
    _restore(fs, path)
    return fs.exists(path)


def stored_rows(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The stored table, or None when there is no table or it has never held a row."""
    if not table_exists(spark, path):
        return None
    try:
        return read_table(spark, path, merge_schema=merge_schema)
    except AnalysisException as problem:
        if problem.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def append_new_columns(spark: SparkSession, path: str, batch: DataFrame,
                       partition_by: Sequence[str] = ()) -> None:
    """Append ``batch``, widening the table with any columns it lacks.

    Existing columns keep their types (batch values are cast to them), older
    rows read NULL in the new columns, and a stored column missing from the
    batch is written as NULL. No column is ever dropped.
    """
    current = stored_rows(spark, path, merge_schema=True)
    if current is None:
        append_rows(batch, path, partition_by)
        return
    stored = current.schema
    have = {f.name.lower(): f for f in stored.fields}
    cols = []
    for f in stored.fields:
        match = [c for c in batch.columns if c.lower() == f.name.lower()]
        src = F.col(match[0]) if match else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    for c in batch.columns:
        if c.lower() not in have:
            cols.append(F.col(c))
    append_rows(batch.select(*cols), path, partition_by)


# ---------------------------------------------------------------- partitions


def _partition_dir(spec: dict[str, str | None]) -> str:
    return "/".join(f"{k}={DEFAULT_PARTITION if v is None else v}" for k, v in spec.items())


def _literal_spec(row, cols: Sequence[str]) -> dict[str, str | None]:
    out = {}
    for c in cols:
        v = row[c]
        out[c] = None if v is None else (v.isoformat() if hasattr(v, "isoformat") else str(v))
    return out


def partition_rows(spark: SparkSession, path: str, parts: Iterable[dict[str, str | None]]) -> DataFrame | None:
    """The stored rows of some partitions, or None if none of them exists. No other partition is listed."""
    fs = Storage(spark, path)
    _restore(fs, path)
    folders = [f"{path}/{part}" for part in sorted({_partition_dir(p) for p in parts})]
    folders = [folder for folder in folders if fs.data_files(folder)]
    return spark.read.option("basePath", path).parquet(*folders) if folders else None


def rewrite_partitions(spark: SparkSession, path: str, new_content: DataFrame, partition_cols: Sequence[str],
                       touched: Iterable[dict[str, str | None]]) -> None:
    """Replace exactly the ``touched`` partitions with ``new_content``; others keep their files.

    ``new_content`` must hold every row those partitions should contain
    afterwards and no row of any other partition. A partition that has no
    rows any more is overwritten with an empty file.
    """
    fs = Storage(spark, path)
    parts = [f"{path}/{part}" for part in sorted({_partition_dir(t) for t in touched})]
    before = {part: fs.data_files(part) for part in parts}
    writer = new_content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
    writer.partitionBy(*partition_cols).parquet(path)
    for part in parts:
        if before[part] and fs.data_files(part) == before[part]:
            empty = spark.createDataFrame([], new_content.drop(*partition_cols).schema)
            empty.write.mode("overwrite").parquet(part)


def touched_partitions(df: DataFrame, partition_cols: Sequence[str]) -> list[dict[str, str | None]]:
    """Distinct partition values present in ``df`` (one small row per partition)."""
    rows = df.select(*partition_cols).distinct().collect()
    return [_literal_spec(r, partition_cols) for r in rows]


def in_partitions(df: DataFrame, partition_cols: Sequence[str], touched: list[dict]) -> Column:
    if not touched:
        return F.lit(False)
    conds = []
    for spec in touched:
        parts = []
        for c in partition_cols:
            v = spec[c]
            parts.append(F.col(c).isNull() if v is None else (F.col(c).cast("string") == F.lit(v)))
        cond = parts[0]
        for p in parts[1:]:
            cond = cond & p
        conds.append(cond)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def merge_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                 partition_cols: Sequence[str], partitions_follow_key: bool = False) -> None:
    """Upsert ``batch`` on ``keys``: stored rows with a batch key are replaced, new keys inserted.

    A batch with a repeated key is rejected before anything is written.
    Only partitions holding batch rows, or stored rows whose key is in the
    batch, are rewritten; with ``partitions_follow_key`` (the key fixes the
    partition) the stored table is not searched for old copies elsewhere.
    Columns new to the table are added; older rows read NULL there.
    """
    batch = batch.checkpoint(eager=True)
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"batch repeats a key of {list(keys)}; merge refused")
    _replace_keys(spark, path, batch, batch, keys, partition_cols, partitions_follow_key)


def delete_insert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                  partition_cols: Sequence[str], partitions_follow_key: bool = False) -> None:
    """Delete stored rows whose key occurs in ``batch``, then insert the batch.

    Keys may repeat in both. Key text compares exactly and a NULL key part
    matches nothing.
    """
    batch = batch.checkpoint(eager=True)
    _replace_keys(spark, path, batch, batch, keys, partition_cols, partitions_follow_key)


def replace_keys(spark: SparkSession, path: str, gone: DataFrame, batch: DataFrame, keys: Sequence[str],
                 partition_cols: Sequence[str]) -> None:
    """Delete stored rows whose key occurs in ``gone``, then insert ``batch``, whose keys are among them.

    ``gone`` holds the keys and their partitions (the key fixes the
    partition); other partitions keep their files.
    """
    _replace_keys(spark, path, batch, gone, keys, partition_cols, True)


def _align(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Batch columns cast to the stored types; stored columns it lacks as NULL; new ones kept."""
    stored = {f.name: f.dataType for f in target.schema.fields}
    cols = [(F.col(c).cast(stored[c]) if c in batch.columns else F.lit(None).cast(stored[c])).alias(c)
            for c in target.columns]
    cols += [F.col(c) for c in batch.columns if c not in stored]
    return batch.select(*cols)


def _replace_keys(spark: SparkSession, path: str, batch: DataFrame, gone: DataFrame, keys: Sequence[str],
                  partition_cols: Sequence[str], partitions_follow_key: bool) -> None:
    target = stored_rows(spark, path, merge_schema=True)
    if target is None:
        append_rows(batch, path, partition_cols)
        return
    # A batch's distinct keys are usually few (a month of bases, a day of
    # trips); broadcast them when a count proves it, so a hot key in the
    # stored table never meets a shuffle. Otherwise the join is shuffled and
    # adaptive execution splits skewed partitions.
    batch_keys = R.bounded_broadcast(gone.select(*keys).where(_all_not_null(keys)).distinct())
    touched_list = touched_partitions(gone, partition_cols)
    if not partitions_follow_key:
        hit = target.join(batch_keys, list(keys), "left_semi")
        seen = {_partition_dir(d) for d in touched_list}
        touched_list += [d for d in touched_partitions(hit, partition_cols) if _partition_dir(d) not in seen]
    keep = target.where(in_partitions(target, partition_cols, touched_list))
    keep = keep.join(batch_keys, list(keys), "left_anti")
    new_content = keep.unionByName(_align(batch, target), allowMissingColumns=True)
    rewrite_partitions(spark, path, new_content, partition_cols, touched_list)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond
