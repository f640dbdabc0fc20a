"""Generic relational building blocks: filters, lookups, deduplication, unions.

All operators are lazy DataFrame transformations; the only eager step is the
row-count check behind ``bounded_broadcast``.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup that is shipped to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only when it holds at most ``max_rows`` rows.

    Larger sides are returned unmarked so the planner falls back to a
    shuffle join (with adaptive skew handling) instead of copying an
    unbounded table to every executor. The rows are counted anew for each
    call (no further than the limit), since a lookup may have been replaced.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def drop_null_keys(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    cond = functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def as_literal(value, data_type: str = "timestamp_ntz") -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(data_type)
    if isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast(data_type)
    return F.lit(str(value)).cast(data_type)


def in_window(df: DataFrame, col: str, start, end, data_type: str = "timestamp_ntz") -> DataFrame:
    """Half-open window ``start <= col < end``; NULL is outside."""
    c = F.col(col)
    return df.where((c >= as_literal(start, data_type)) & (c < as_literal(end, data_type)))


def in_closed_range(df: DataFrame, col: str, lo, hi, data_type: str = "timestamp_ntz") -> DataFrame:
    """``lo <= col <= hi``; date bounds mean midnight, so the last day counts only at 00:00."""
    return df.where(F.col(col).between(as_literal(lo, data_type), as_literal(hi, data_type)))


def where_equal(df: DataFrame, **values) -> DataFrame:
    """Equality predicates joined by AND."""
    if not values:
        return df
    cond = functools.reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in values.items()])
    return df.where(cond)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL keys group together): the first by ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    group limit before the shuffle and a final one after it, so a hot key
    is reduced on the map side before it reaches a single task.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def total_order(df: DataFrame, first: Sequence[Column], exclude: Iterable[str]) -> list[Column]:
    """``first``, then every other column ascending with NULLs last, in schema order."""
    skip = set(exclude)
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in skip]
    return list(first) + rest


def concat_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """N-way bag union matched by column name; duplicates kept."""
    if not frames:
        raise ValueError("concat_batches needs at least one frame")
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def few_files(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows arranged for a write partitioned by a column: few files for each partition.

    Spark brings a partition's rows together, joins small partitions in one
    task and splits a large one by its measured size, without a sample.
    """
    return df.hint("rebalance", partition_col)


def preview(df: DataFrame, n: int, order: Sequence[str | Column] | None = None) -> DataFrame:
    """First ``n`` rows, ordered first when an order is given; ``n = 0`` keeps the schema only."""
    if order:
        df = df.orderBy(*order)
    return df.limit(n)


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left_key: Column,
    right_key: str,
    take: dict[str, str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left equi-join on a small lookup, adding the ``take`` columns renamed.

    Unmatched rows stay with NULL in the added columns.
    """
    lk = lookup.select(F.col(right_key).alias("__lk"), *[F.col(s).alias(d) for s, d in take.items()])
    lk = bounded_broadcast(lk, max_rows)
    out = df.join(lk, left_key == F.col("__lk"), "left")
    return out.drop("__lk")
