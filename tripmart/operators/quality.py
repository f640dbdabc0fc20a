"""Data-quality checks.

The single checks return the violating rows (or repeated keys) and pass when
there are none. ``run_suite`` evaluates a whole declared suite without
rebuilding any table: every row-level check of one table is fused into a
single aggregation pass, and keyed checks add one grouped pass each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import relational as R

RESULT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "status"]


# ---------------------------------------------------------------- single checks


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts."""
    return check_unique_combination(df, [col])


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Column tuples occurring more than once; tuples with a NULL part are not compared."""
    keyed = R.drop_null_keys(df, list(cols))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose value is outside ``values``; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no ``key`` in the parent."""
    parent_keys = parent.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    parent_keys = R.bounded_broadcast(parent_keys)
    return child.where(F.col(col).isNotNull()).join(parent_keys, F.col(col) == F.col("__key"), "left_anti")


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is below 0."""
    return df.where(F.col(col) < 0)


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is 0 or below."""
    return df.where(F.col(col) <= 0)


def check_scalar(df: DataFrame, agg: Column, expected) -> DataFrame:
    """One row holding the aggregate and whether it equals ``expected`` (NULL-safe)."""
    return df.agg(agg.alias("value")).select("value", F.col("value").eqNullSafe(F.lit(expected)).alias("passed"))


def check_freshness(df: DataFrame, col: str, as_of, warn_hours: int = 24, error_hours: int = 48,
                    name: str | None = None) -> DataFrame:
    """Age in whole hours of the latest ``col`` against warn and error thresholds.

    ``as_of`` is an argument, so a result can be repeated. An empty table
    or all-NULL times give a NULL latest value and 'error'.
    """
    as_of_lit = R.as_literal(as_of)
    latest = df.agg(F.max(col).alias("latest_pickup"))
    age = F.timestamp_diff("HOUR", F.col("latest_pickup"), as_of_lit)
    status = (F.when(F.col("age_hours").isNull(), "error")
              .when(F.col("age_hours") <= warn_hours, "pass")
              .when(F.col("age_hours") <= error_hours, "warn")
              .otherwise("error"))
    out = latest.withColumn("age_hours", age.cast("bigint")).withColumn("status", status)
    if name is not None:
        out = out.select(F.lit(name).alias("feed"), "*")
    return out


def _type_text(t: T.DataType) -> str:
    return t.simpleString()


def check_contract(df: DataFrame, contract: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Differences between a frame's columns and a declared layout.

    Returns (column_name, finding, expected_type, actual_type) with finding
    'missing', 'extra' or 'type'. Names compare case-insensitively. Only
    the schema is read; no data is touched.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    expected = {f.name.lower(): f for f in contract.fields}
    out = []
    for key, f in expected.items():
        if key not in actual:
            out.append((f.name, "missing", _type_text(f.dataType), None))
        elif actual[key].dataType != f.dataType:
            out.append((f.name, "type", _type_text(f.dataType), _type_text(actual[key].dataType)))
    for key, f in actual.items():
        if key not in expected:
            out.append((f.name, "extra", None, _type_text(f.dataType)))
    return out


CONTRACT_FINDINGS = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("finding", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
])


def enforce_contract(df: DataFrame, contract: T.StructType, allow_extra: bool = False) -> DataFrame:
    """``df`` unchanged when it matches the contract; otherwise an error listing every finding.

    With ``allow_extra``, columns beyond the contract are no findings.
    """
    findings = [f for f in check_contract(df, contract) if not (allow_extra and f[1] == "extra")]
    if findings:
        raise ValueError(f"table does not match its contract: {findings}")
    return df


# ---------------------------------------------------------------- suite


def _repeated_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``check_unique_combination`` for large tables, whose keys seldom repeat.

    Only a number made from each key is shuffled. Keys whose number occurs
    more than once are then compared themselves, so the result is exact.
    """
    keyed = R.drop_null_keys(df, list(cols)).select(*cols)
    number = F.xxhash64(*cols)
    suspects = keyed.groupBy(number.alias("__number")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__number").checkpoint()
    return check_unique_combination(keyed.join(R.bounded_broadcast(suspects), number == F.col("__number"), "left_semi"), cols)


@dataclass(frozen=True)
class Check:
    """One declared check on one table."""

    table: str
    kind: str  # not_null, unique, unique_combination, accepted_values, relationships, non_negative, positive
    columns: tuple[str, ...]
    values: tuple = ()
    parent: str | None = None
    parent_key: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


_ROW_LEVEL: dict[str, Callable[[Check], Column]] = {
    "not_null": lambda c: F.col(c.columns[0]).isNull(),
    "accepted_values": lambda c: F.col(c.columns[0]).isNotNull() & ~F.col(c.columns[0]).isin(*c.values),
    "non_negative": lambda c: F.col(c.columns[0]) < 0,
    "positive": lambda c: F.col(c.columns[0]) <= 0,
}


def _result(table: str, check: str, column: str, failures: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"),
    ]


def summarize(table: str, check: str, column: str, violations: DataFrame) -> DataFrame:
    """One result row counting the rows of ``violations``."""
    return violations.agg(F.count(F.lit(1)).alias("__n")).select(*_result(table, check, column, F.col("__n")))


def summarize_scalar(table: str, check: str, column: str, value: DataFrame,
                     failures: Callable[[Column], Column]) -> DataFrame:
    """One result row from a one-row aggregate and a rule mapping it to a failure count."""
    first = value.columns[0]
    return value.select(*_result(table, check, column, failures(F.col(first))))


def run_suite(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over stored ``tables``; one result row per check.

    Row-level checks of a table share one aggregation; a uniqueness check
    counts distinct repeated values; a relationship check counts child rows
    without a parent. NULL passes uniqueness, accepted-value and
    relationship checks.
    """
    parts = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in _ROW_LEVEL:
            by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        aggs = [F.count_if(_ROW_LEVEL[c.kind](c)).alias(f"__c{i}") for i, c in enumerate(cs)]
        wide = tables[table].agg(*aggs)
        rows = [F.struct(*_result(c.table, c.kind, c.column_name, F.col(f"__c{i}"))) for i, c in enumerate(cs)]
        parts.append(wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    for c in checks:
        if c.kind in ("unique", "unique_combination"):
            repeated = _repeated_keys(tables[c.table], c.columns)
            parts.append(summarize(c.table, c.kind, c.column_name, repeated))
        elif c.kind == "relationships":
            orphans = check_relationship(tables[c.table], c.columns[0], tables[c.parent], c.parent_key)
            parts.append(summarize(c.table, c.kind, c.column_name, orphans))
        elif c.kind not in _ROW_LEVEL:
            raise ValueError(f"unknown check kind {c.kind!r}")
    return R.concat_batches(parts).select(*RESULT_COLUMNS)

