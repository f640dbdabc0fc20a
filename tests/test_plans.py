"""Physical plans: broadcast lookups, map-side group limits, pushed filters, no Python in the hot path."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.plans import analysis as AN


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


def test_flagship_plan(spark, root):
    plan = plan_of(jobs.monthly_zone_revenue(spark, root))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_month_count_pushes_the_range_to_the_scan(spark, root):
    plan = plan_of(jobs.service_month_trip_count(spark, root))
    green_scan = [s for s in plan.split("FileScan") if "green_tripdata.parquet" in s][0]
    pushed = green_scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2019-10-01" in pushed
    assert "LessThan(lpep_pickup_datetime,2019-11-01" in pushed
    assert "yellow_tripdata" not in plan


def test_vendor_range_reads_two_columns_with_pushed_bounds(spark, root):
    plan = plan_of(jobs.vendors_in_dropoff_range(spark, root))
    assert "ReadSchema: struct<VendorID:bigint,tpep_dropoff_datetime:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(tpep_dropoff_datetime" in plan and "LessThanOrEqual(tpep_dropoff_datetime" in plan


def test_interval_window_reads_only_its_months(spark, root):
    plan = plan_of(jobs.stage_interval_trips(spark, root, "2019-03-01", "2019-04-01"))
    assert "StringStartsWith(filename,yellow_tripdata_2019-03)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_sketches_aggregate_partially(spark, root):
    plan = plan_of(jobs.approx_fare_quantiles(spark, root))
    assert "partial_percentile_approx" in plan


def test_peak_counts_trips_under_way_and_carries_over_midnight(spark):
    rows = [("Green", "2020-01-01 23:00:00", "2020-01-02 00:30:00"), ("Green", "2020-01-01 10:00:00", "2020-01-01 11:00:00"),
            ("Green", "2020-01-01 11:00:00", "2020-01-02 00:00:00"), ("Green", "2020-01-03 05:00:00", "2020-01-03 05:00:00"), ("Green", None, "2020-01-03 05:00:00")]
    fact = spark.createDataFrame(rows, "service_type string, p string, d string").selectExpr(
        "service_type", "cast(p as timestamp_ntz) pickup_datetime", "cast(d as timestamp_ntz) dropoff_datetime")
    got = [(str(r["trip_date"]), r["active_trips"], r["peak_trips"], str(r["peak_time"])) for r in AN.peak_active_trips(fact).orderBy("trip_date").collect()]
    assert got == [("2020-01-01", 3, 2, "2020-01-01 23:00:00"), ("2020-01-02", 1, 1, "2020-01-02 00:00:00")]


def test_reconciliation_accounts_for_every_raw_record(spark):
    raw = spark.createDataFrame([(1, "2020-01-05", 1.0004), (1, "2020-01-05", 1.0004), (None, "2020-01-09", 2.5), (None, None, None)], "VendorID long, p string, total_amount double")
    raw = raw.withColumn("p", F.col("p").cast("timestamp_ntz"))
    clean = raw.limit(1).selectExpr("'Green' service_type", "p pickup_datetime", "total_amount")
    got = {str(r["month"]): [str(x) for x in r[2:]] for r in AN.feed_reconciliation({"Green": (raw, "p")}, clean).collect()}
    assert got == {"2020-01-01": ["3", "1", "1", "1", "4.500", "2.500", "1.000", "1.000"], "None": ["1", "1", "0", "0", "0.000", "0.000", "0.000", "0.000"]}
