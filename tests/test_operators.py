"""Small operators: filters, previews, casts, views, seeds and audits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators import relational as R


def test_where_equal_and_ranges(spark):
    df = spark.createDataFrame([("Green", 2019, 10), ("Green", 2019, 11), ("Yellow", 2019, 10)], "s string, y int, m int")
    assert R.where_equal(df, s="Green", m=10).count() == 1
    assert R.where_equal(df).count() == 3
    t = spark.createDataFrame([(dt.datetime(2020, 3, 15, 0, 0),), (dt.datetime(2020, 3, 15, 0, 0, 1),)], "t timestamp_ntz")
    assert R.in_closed_range(t, "t", "2020-03-01", "2020-03-15").count() == 1
    assert R.in_window(t, "t", "2020-03-01", "2020-03-15").count() == 0


def test_preview_orders_and_keeps_schema(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    assert [r.v for r in R.preview(df, 2, ["v"]).collect()] == [1, 2]
    empty = R.preview(df, 0)
    assert empty.count() == 0 and empty.columns == ["v"]


def test_casts_and_time_text(spark):
    df = spark.createDataFrame([("12.34", "2019-01-01 10:00:05.5")], "a string, t string")
    r = df.select(C.safe_cast(F.lit("x"), "int").alias("bad"), C.money("a").alias("m"),
                  C.parse_timestamp("t").alias("ts")).first()
    assert r.bad is None and str(r.m) == "12.340" and r.ts == dt.datetime(2019, 1, 1, 10, 0, 5, 500000)
    iso = df.select(C.iso_seconds(C.parse_timestamp("t"))).first()[0]
    assert iso == "2019-01-01T10:00:05"
    y, m = C.year_month_parts(C.parse_timestamp("t"))
    assert tuple(df.select(y, m).first()) == (2019, 1)
    with pytest.raises(PySparkException):
        df.select(C.strict_cast(F.lit("x"), "int")).collect()


def test_bounded_broadcast_falls_back_beyond_the_bound(spark):
    small = R.bounded_broadcast(spark.range(5), max_rows=10)
    big = R.bounded_broadcast(spark.range(50), max_rows=10)
    left = spark.range(100).withColumnRenamed("id", "k")
    plan_small = left.join(small, left.k == small.id)._jdf.queryExecution().optimizedPlan().toString()
    plan_big = left.join(big, left.k == big.id)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan_small.lower() and "broadcast" not in plan_big.lower()
