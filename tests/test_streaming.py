"""Streaming jobs over small files the tests land themselves."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from tests import rows as RW
from tripmart import schemas as S
from tripmart.plans import warehouse as WH
from tripmart.streaming import trips as ST


def land(spark, df, folder, name):
    tmp = f"{folder}_tmp_{name}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(f"{tmp}/{part}", f"{folder}/{name}.parquet")
    shutil.rmtree(tmp)


def test_ingest_reads_each_file_once_across_restarts(spark, scratch):
    schema = RW.YELLOW_SCHEMA
    jan = spark.createDataFrame([RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00")] * 2, schema)
    feb = spark.createDataFrame([RW.yellow("2019-02-01 10:00:00", "2019-02-01 10:10:00",
                                           filename="yellow_tripdata_2019-02.csv")], schema)
    landing, table, ckpt = {"yellow": f"{scratch}/in"}, f"{scratch}/raw", f"{scratch}/ckpt"
    land(spark, jan, landing["yellow"], "yellow_tripdata_2019-01")
    ST.drain([ST.ingest_stream(spark, landing, {"yellow": schema}, table, ckpt)])
    land(spark, feb, landing["yellow"], "yellow_tripdata_2019-02")
    ST.drain([ST.ingest_stream(spark, landing, {"yellow": schema}, table, ckpt)])
    ST.drain([ST.ingest_stream(spark, landing, {"yellow": schema}, table, ckpt)])
    got = sorted(r.month for r in spark.read.parquet(table).collect())
    assert got == ["2019-01", "2019-01", "2019-02"]


def test_clean_trips_stream_is_order_free(spark, scratch):
    rows = [RW.yellow("2019-01-01 10:00:00", d) for d in ("2019-01-01 10:30:00", "2019-01-01 10:10:00")]
    rows.append(RW.yellow("2019-01-05 08:00:00", "2019-01-05 08:10:00"))
    staged = WH.union_services(WH.stage_green(spark.createDataFrame([], RW.GREEN_SCHEMA)),
                               WH.stage_yellow(spark.createDataFrame(rows, RW.YELLOW_SCHEMA)))
    batches = [staged.where(F.col("dropoff_datetime") == dt.datetime(2019, 1, 1, 10, 30)),
               staged.where(F.col("dropoff_datetime") != dt.datetime(2019, 1, 1, 10, 30))]
    for i, b in enumerate(batches):
        land(spark, b, f"{scratch}/in", f"part{i}")
    table = f"{scratch}/clean"
    ST.drain([ST.clean_trips_stream(spark, f"{scratch}/in", table, f"{scratch}/ckpt")])
    got = ST.clean_trips_table(spark, table, RW.payment_types(spark))
    want = WH.clean_trips(staged, RW.payment_types(spark))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.select(*S.CLEAN_COLUMNS).collect())


def test_daily_counts_update_late_days(spark, scratch):
    schema = RW.YELLOW_SCHEMA
    land(spark, spark.createDataFrame([RW.yellow("2019-01-02 10:00:00", "2019-01-02 10:10:00", fare=1.25)], schema),
         f"{scratch}/in/yellow", "a")
    ST.drain([ST.daily_counts_stream(spark, {"yellow": f"{scratch}/in/yellow"}, {"yellow": schema}, f"{scratch}/out",
                                     f"{scratch}/ckpt")])
    land(spark, spark.createDataFrame([RW.yellow("2019-01-02 11:00:00", "2019-01-02 11:10:00", fare=2.5),
                                       RW.yellow(None, "2019-01-02 11:10:00")], schema), f"{scratch}/in/yellow", "b")
    ST.drain([ST.daily_counts_stream(spark, {"yellow": f"{scratch}/in/yellow"}, {"yellow": schema}, f"{scratch}/out",
                                     f"{scratch}/ckpt")])
    got = [(r.trip_date.isoformat(), r.trips, float(r.fare)) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert got == [("2019-01-02", 2, 3.75)]
