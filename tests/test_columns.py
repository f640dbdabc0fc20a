"""Scalar column expressions on hand-picked values."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tripmart.functions import columns as C


def one(spark, expr, sql_values):
    return spark.sql(f"select {sql_values}").select(expr.alias("v")).first()["v"]


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    keys = [r[0] for r in df.select(C.surrogate_key("a", "b")).collect()]
    assert keys[0] != keys[1]
    sentinel = C.SURROGATE_NULL
    assert keys[0] == hashlib.md5(f"1-{sentinel}".encode()).hexdigest()


def test_surrogate_key_prints_fraction_only_when_present(spark):
    df = spark.sql("select timestamp_ntz'2019-01-01 10:00:00' a, timestamp_ntz'2019-01-01 10:00:00.5' b")
    a, b = df.select(C.surrogate_key("a"), C.surrogate_key("b")).first()
    assert a == hashlib.md5(b"2019-01-01 10:00:00").hexdigest()
    assert b == hashlib.md5(b"2019-01-01 10:00:00.5").hexdigest()


def test_duration_counts_minute_boundaries(spark):
    df = spark.sql("""select timestamp_ntz'2019-01-01 10:00:59' a, timestamp_ntz'2019-01-01 10:01:01' b,
                      cast(null as timestamp_ntz) n, timestamp_ntz'1969-12-31 23:59:30' old""")
    r = df.select(C.duration_minutes("a", "b").alias("f"), C.duration_minutes("b", "a").alias("r"),
                  C.duration_minutes("a", "n").alias("n"), C.duration_minutes("old", "a").alias("o")).first()
    assert (r.f, r.r, r.n) == (1, -1, None)
    start, end = dt.datetime(1969, 12, 31, 23, 59), dt.datetime(2019, 1, 1, 10, 0)
    assert r.o == (end - start) // dt.timedelta(minutes=1)


def test_lenient_int_reads_code_text(spark):
    df = spark.createDataFrame([("1",), ("1.0",), (" 1",), ("",), ("NA",), (None,), ("2.5",), ("-2.5",)], "c string")
    assert [r[0] for r in df.select(C.lenient_int("c")).collect()] == [1, 1, 1, None, None, None, 3, -3]


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    names = [r[0] for r in df.select(C.vendor_name("v")).collect()]
    assert names == ["Creative Mobile Technologies", "VeriFone Inc.", None, "Unknown/Other", None]


def test_file_period_for_any_extension(spark):
    df = spark.createDataFrame([("yellow_tripdata_2019-03.csv",), ("green_tripdata_2020-11.csv.gz",),
                                ("fhv_tripdata_2019-12.parquet",), ("nodate.csv",)], "f string")
    got = [tuple(r) for r in df.select(C.file_period("f", "month"), C.file_period("f", "year")).collect()]
    assert got == [("2019-03", "2019"), ("2020-11", "2020"), ("2019-12", "2019"), (None, None)]


def test_truncate_to_second_and_month_start(spark):
    df = spark.sql("select timestamp_ntz'2019-05-17 10:00:59.999' t")
    r = df.select(C.truncate_to_second("t").cast("string").alias("s"), C.month_start("t").cast("string").alias("m"),
                  C.month_label(F.lit(2019), F.lit(5)).alias("l")).first()
    assert (r.s, r.m, r.l) == ("2019-05-17 10:00:59", "2019-05-01", "2019-05")
