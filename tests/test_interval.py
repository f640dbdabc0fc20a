"""Interval pipeline: month ranges, normalization, window staging, window replacement, backfill."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import rows as RW
from tests.compare import rows_of_spark
from tripmart.plans import interval as IV
from tripmart.sources.feeds import Feeds


def test_month_ranges():
    assert IV.months_between("2019-12-15", "2020-02-01") == ["2019-12", "2020-01", "2020-02"]
    assert IV.months_between("2020-02-01", "2019-12-15") == []
    assert IV.months_touching_window("2020-12-01", "2021-01-01") == ["2020-12"]
    assert IV.following_months("2019-11", 3) == ["2019-12", "2020-01", "2020-02"]
    assert [w[0].month for w in IV.month_windows("2019-11-15", "2020-02-01")] == [11, 12, 1]


def test_normalize_rejects_unknown_service_and_missing_column(spark):
    g = spark.createDataFrame([RW.green("2019-01-01 10:00:00.7", "2019-01-01 10:10:00")], RW.GREEN_SCHEMA)
    with pytest.raises(ValueError, match="blue"):
        IV.normalize_trips(g, "blue")
    with pytest.raises(ValueError, match="fare_amount"):
        IV.normalize_trips(g.drop("fare_amount"), "green")
    r = IV.normalize_trips(g, "green").first()
    assert r.pickup_datetime == dt.datetime(2019, 1, 1, 10, 0, 0) and r.month == "2019-01"


def test_composite_dedup_prefers_green_and_ignores_service(spark):
    rows = [RW.green("2019-01-01 10:00:00", "2019-01-01 10:10:00", payment=None)]
    y = [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00", payment=7)]
    feeds = {"green": spark.createDataFrame(rows, RW.GREEN_SCHEMA), "yellow": spark.createDataFrame(y, RW.YELLOW_SCHEMA)}
    raw = IV.read_month_range(feeds, "2019-01-01", "2019-01-31")
    staged = IV.stage_interval(raw, RW.payments(spark), "2019-01-01", "2019-02-01").collect()
    assert len(staged) == 1 and staged[0].taxi_type == "green" and staged[0].payment_type_name is None


def test_window_bounds_are_half_open(spark):
    y = [RW.yellow("2019-02-01 00:00:00", "2019-02-01 00:10:00"), RW.yellow("2019-01-31 23:59:59", "2019-02-01 00:10:00")]
    feeds = {"yellow": spark.createDataFrame(y, RW.YELLOW_SCHEMA)}
    raw = IV.read_month_range(feeds, "2019-01-01", "2019-01-31", services=["yellow"])
    staged = IV.stage_interval(raw, RW.payments(spark), "2019-01-01", "2019-02-01").collect()
    assert [r.pickup_datetime for r in staged] == [dt.datetime(2019, 1, 31, 23, 59, 59)]


def _staged(spark, day, fare):
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(day), dt.datetime.fromisoformat(day) + dt.timedelta(minutes=5), 1, 2, fare, "green", "cash")],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id bigint, "
        "dropoff_location_id bigint, fare_amount double, taxi_type string, payment_type_name string",
    ).withColumn("pickup_date", F.to_date("pickup_datetime"))


def test_replace_window_rewrites_only_the_window(spark, scratch):
    path = f"{scratch}/staged"
    stored = _staged(spark, "2019-06-15 10:00:00", 1.0).unionByName(_staged(spark, "2019-07-02 10:00:00", 2.0))
    IV.replace_window(spark, path, stored, "pickup_datetime", dt.datetime(2019, 6, 1), dt.datetime(2019, 8, 1), "pickup_date")
    batch = _staged(spark, "2019-06-20 10:00:00", 5.0)
    for _ in range(2):
        IV.replace_window(spark, path, batch, "pickup_datetime", dt.datetime(2019, 6, 1), dt.datetime(2019, 7, 1), "pickup_date")
        fares = sorted(r.fare_amount for r in spark.read.parquet(path).collect())
        assert fares == [2.0, 5.0]
    IV.replace_window(spark, path, batch.limit(0), "pickup_datetime", dt.datetime(2019, 6, 1), dt.datetime(2019, 7, 1), "pickup_date")
    assert [r.fare_amount for r in spark.read.parquet(path).collect()] == [2.0]


def test_replace_window_rejects_rows_outside(spark, scratch):
    path = f"{scratch}/staged"
    with pytest.raises(Exception, match="outside"):
        IV.replace_window(spark, path, _staged(spark, "2019-07-02 10:00:00", 1.0), "pickup_datetime",
                          dt.datetime(2019, 6, 1), dt.datetime(2019, 7, 1), "pickup_date")


def test_date_window_needs_midnights(spark, scratch):
    with pytest.raises(ValueError):
        IV.replace_window(spark, f"{scratch}/r", _staged(spark, "2019-06-02 10:00:00", 1.0), "pickup_datetime",
                          dt.datetime(2019, 6, 1, 6), dt.datetime(2019, 7, 1), "pickup_date", granularity="date")


def test_missing_month_fails_before_the_table_changes(spark, scratch, data_root):
    f = Feeds(spark, f"{data_root}/sf0.001")
    feeds = {"green": f.green_tripdata, "yellow": f.yellow_tripdata}
    path = f"{scratch}/raw"
    IV.ingest_trips(spark, feeds, path, "2019-01-01", "2019-01-31")
    before = spark.read.parquet(path).count()
    with pytest.raises(FileNotFoundError, match="2021-01"):
        IV.ingest_trips(spark, feeds, path, "2020-12-01", "2021-01-15")
    assert spark.read.parquet(path).count() == before


def test_backfill_equals_one_run_and_reruns_change_nothing(spark, data_root):
    root = f"{data_root}/sf0.001"
    f = Feeds(spark, root)
    feeds = {"green": f.green_tripdata, "yellow": f.yellow_tripdata}
    dst = tempfile.mkdtemp(prefix="backfill-")
    IV.backfill(spark, feeds, f.payment_lookup, dst, "2019-01-01", "2019-04-01")
    months = IV.months_touching_window("2019-01-01", "2019-04-01") + ["2019-04", "2019-05", "2019-06"]
    once = IV.stage_interval(IV.read_month_range(feeds, None, None, months=months), f.payment_lookup,
                             "2019-01-01", "2019-04-01")
    assert rows_of_spark(IV.stored_staged(spark, dst)) == rows_of_spark(once)
    report = rows_of_spark(IV.stored_report(spark, dst))
    IV.backfill(spark, feeds, f.payment_lookup, dst, "2019-01-01", "2019-04-01", resume=False,
                windows=[(dt.datetime(2019, 2, 1), dt.datetime(2019, 3, 1))])
    assert rows_of_spark(IV.stored_report(spark, dst)) == report
    assert report == rows_of_spark(IV.daily_trips_report(once))


def test_read_month_files_from_landed_layout(spark, scratch):
    schema = RW.YELLOW_SCHEMA
    for m in ("2019-12", "2020-01", "2020-02"):
        rows = [RW.yellow(f"{m}-05 10:00:00", f"{m}-05 10:10:00", filename="ignored")]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/tmp_{m}")
        import glob
        import shutil
        part = glob.glob(f"{scratch}/tmp_{m}/part-*.parquet")[0]
        shutil.move(part, f"{scratch}/yellow_tripdata_{m}.parquet")
    df = IV.read_month_files(spark, scratch, "2019-12-15", "2020-02-01", services=["yellow"])
    assert sorted(r.month for r in df.collect()) == ["2019-12", "2020-01", "2020-02"]
    with pytest.raises(FileNotFoundError, match="2020-03"):
        IV.read_month_files(spark, scratch, "2020-01-01", "2020-03-01", services=["yellow"])


def test_run_over_a_window_without_trips_stores_empty_tables(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.001")
    feeds = {"green": f.green_tripdata, "yellow": f.yellow_tripdata}
    dst = tempfile.mkdtemp(prefix="empty-window-")
    # Every feed's files start in 2019; 2018-12-31 holds only a few late rows, if any.
    report = IV.interval_run(spark, feeds, f.payment_lookup, dst, "2019-01-01", "2019-01-01")
    assert report.count() == 0 and IV.stored_staged(spark, dst).count() == 0


def test_interval_run_over_landed_monthly_files(spark, scratch):
    import glob
    import shutil
    rows = {"2019-03": [RW.yellow("2019-03-05 10:00:00", "2019-03-05 10:10:00", fare=4.0),
                        RW.yellow("2019-03-06 10:00:00", "2019-03-06 10:10:00", fare=6.0)],
            "2019-04": [RW.yellow("2019-03-31 23:00:00", "2019-03-31 23:10:00", fare=5.0)]}
    landed = f"{scratch}/landed"
    os.makedirs(landed)
    for m, rs in rows.items():
        spark.createDataFrame(rs, RW.YELLOW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/tmp_{m}")
        shutil.move(glob.glob(f"{scratch}/tmp_{m}/part-*.parquet")[0], f"{landed}/yellow_tripdata_{m}.parquet")
    dst = f"{scratch}/dst"
    report = IV.interval_run(spark, landed, RW.payments(spark), dst, "2019-03-01", "2019-04-01",
                             services=["yellow"])
    got = sorted((r.trip_date.isoformat(), r.trip_count, r.total_fare) for r in report.collect())
    assert got == [("2019-03-05", 1, 4.0), ("2019-03-06", 1, 6.0), ("2019-03-31", 1, 5.0)]


def test_trips_filed_early_or_very_late_reach_their_window(spark, scratch):
    def rows(stamps, name):
        return (spark.createDataFrame([(s, s, 1, 2, 5.0, 1, name) for s in stamps],
                                      "p string, d string, pu long, do long, fare double, pay long, filename string")
                .selectExpr("cast(p as timestamp_ntz) tpep_pickup_datetime", "cast(d as timestamp_ntz) tpep_dropoff_datetime",
                            "pu PULocationID", "do DOLocationID", "fare fare_amount", "pay payment_type", "filename"))

    feed = rows(["2020-01-05 10:00:00", "2020-02-03 10:00:00"], "yellow_tripdata_2020-01.parquet")
    for month, stamp in (("02", "2020-02-07 10:00:00"), ("06", "2020-01-09 10:00:00")):
        feed = feed.union(rows([stamp], f"yellow_tripdata_2020-{month}.parquet"))
    lookup = spark.createDataFrame([(1, "credit_card")], "payment_type_id long, payment_type_name string")
    IV.backfill(spark, {"yellow": feed}, lookup, scratch, "2020-01-01", "2020-03-01", services=["yellow"])
    assert IV.stored_staged(spark, scratch).count() == 4
    IV.interval_run(spark, {"yellow": feed}, lookup, scratch, "2020-01-01", "2020-02-01", services=["yellow"])
    assert IV.stored_staged(spark, scratch).count() == 4


def test_changed_files_rerun_only_the_windows_they_touch(spark, scratch):
    def rows(stamps, month, fare=5.0):
        return [RW.yellow(s, s, fare=fare, filename=f"yellow_tripdata_{month}.parquet") for s in stamps]

    def run(files):
        feeds = {"yellow": spark.createDataFrame([r for rs in files for r in rs], RW.YELLOW_SCHEMA)}
        out = IV.backfill_changes(spark, feeds, RW.payments(spark), scratch, "2020-01-01", "2020-05-01", services=["yellow"])
        return sorted((r.window_month.month, r.rows_before, r.rows_after, r.fare_before, r.fare_after) for r in out.collect())

    jan, mar = rows(["2020-01-05 10:00:00"], "2020-01"), rows(["2020-03-05 10:00:00", "2020-03-06 10:00:00"], "2020-03")
    feb, apr = rows(["2020-01-31 10:00:00", "2020-02-05 10:00:00"], "2020-02"), rows(["2020-04-05 10:00:00"], "2020-04")
    assert run([jan, feb, mar, apr]) == [(1, 0, 2, 0.0, 10.0), (2, 0, 1, 0.0, 5.0), (3, 0, 2, 0.0, 10.0), (4, 0, 1, 0.0, 5.0)]
    assert run([apr, mar[::-1], feb, jan]) == []
    # The new February file has lost its January trip and has one in April.
    feb = rows(["2020-02-05 10:00:00", "2020-04-09 10:00:00"], "2020-02", fare=7.0)
    assert run([jan, feb, mar, apr]) == [(1, 2, 1, 10.0, 5.0), (2, 1, 1, 5.0, 7.0), (4, 1, 2, 5.0, 12.0)]
    assert run([jan, feb, mar, apr]) == []
    assert sorted(r.fare_amount for r in IV.stored_staged(spark, scratch).collect()) == [5.0, 5.0, 5.0, 5.0, 7.0, 7.0]
