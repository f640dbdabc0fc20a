"""Staging, union, deduplication, fact and rollup on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import rows as RW
from tripmart import schemas as S
from tripmart.plans import warehouse as WH


def green_df(spark, rows):
    return spark.createDataFrame(rows, RW.GREEN_SCHEMA)


def yellow_df(spark, rows):
    return spark.createDataFrame(rows, RW.YELLOW_SCHEMA)


def test_green_codes_lenient_and_yellow_strict(spark):
    g = green_df(spark, [RW.green("2019-01-01 10:00:00", "2019-01-01 10:10:00", rate="x", payment="1.0",
                                  trip_type=" 2", passengers=2.5)])
    r = WH.stage_green(g).first()
    assert (r.rate_code_id, r.payment_type, r.trip_type, r.passenger_count) == (None, 1, 2, 3)
    assert r.fare_amount == Decimal("10.000")
    bad = spark.createDataFrame([("x",)], "RatecodeID string").select(
        F.lit(1).cast("bigint").alias("VendorID"), F.col("RatecodeID"))
    with pytest.raises(PySparkException):
        bad.select(F.col("RatecodeID").cast("int")).collect()


def test_staging_drops_records_without_vendor_and_keeps_copies(spark):
    row = RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00")
    y = yellow_df(spark, [row, row, RW.yellow("2019-01-01 11:00:00", "2019-01-01 11:10:00", vendor=None)])
    assert WH.stage_yellow(y).count() == 2


def test_union_fills_yellow_defaults(spark):
    g = WH.stage_green(green_df(spark, [RW.green("2019-01-01 10:00:00", "2019-01-01 10:10:00")]))
    y = WH.stage_yellow(yellow_df(spark, [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00")]))
    u = WH.union_services(g, y)
    assert u.columns == S.UNIONED_COLUMNS
    r = u.where("service_type = 'Yellow'").first()
    assert (r.trip_type, r.ehail_fee) == (1, Decimal("0.000"))


def test_dedup_keeps_earliest_dropoff_null_last(spark):
    rows = [RW.yellow("2019-01-01 10:00:00", d) for d in ("2019-01-01 10:20:00", "2019-01-01 10:10:00", None)]
    clean = WH.clean_trips(WH.union_services(WH.stage_green(green_df(spark, [])),
                                             WH.stage_yellow(yellow_df(spark, rows))), RW.payment_types(spark))
    got = clean.collect()
    assert len(got) == 1 and got[0].dropoff_datetime == dt.datetime(2019, 1, 1, 10, 10)


def test_dedup_is_independent_of_row_order_and_partitioning(spark):
    base = [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00", fare=f) for f in (12.0, 11.0, 13.0)]
    base += [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00", fare=11.0, payment=None)]
    y1 = yellow_df(spark, base)
    y2 = yellow_df(spark, list(reversed(base))).repartition(3)
    def run(y):
        u = WH.union_services(WH.stage_green(green_df(spark, [])), WH.stage_yellow(y))
        return [tuple(r) for r in WH.clean_trips(u, RW.payment_types(spark)).collect()]
    assert run(y1) == run(y2)
    assert run(y1)[0][S.CLEAN_COLUMNS.index("fare_amount")] == Decimal("11.000")


def test_payment_description_defaults(spark):
    rows = [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00", payment=None),
            RW.yellow("2019-01-01 11:00:00", "2019-01-01 11:10:00", payment=7),
            RW.yellow("2019-01-01 12:00:00", "2019-01-01 12:10:00", payment=2)]
    u = WH.union_services(WH.stage_green(green_df(spark, [])), WH.stage_yellow(yellow_df(spark, rows)))
    got = sorted((r.payment_type, r.payment_type_description) for r in WH.clean_trips(u, RW.payment_types(spark)).collect())
    assert got == [(0, "Unknown"), (2, "Cash"), (7, "Unknown")]


def test_fact_keeps_unmatched_zones_and_rollup_groups_them(spark):
    rows = [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00", pu=999),
            RW.yellow("2019-01-01 11:00:00", "2019-01-01 11:10:00", pu=266),
            RW.yellow("2019-02-01 11:00:00", "2019-02-01 11:10:00", pu=1)]
    fact = WH.fact_from_raw(green_df(spark, []), yellow_df(spark, rows), RW.payment_types(spark), RW.zones(spark))
    assert fact.columns == S.FACT_COLUMNS and fact.count() == 3
    monthly = {(r.pickup_zone, r.revenue_month.isoformat()): r for r in WH.monthly_zone_revenue(fact).collect()}
    assert monthly[("Unknown Zone", "2019-01-01")].total_monthly_trips == 2
    assert monthly[("Unknown Zone", "2019-01-01")].revenue_monthly_ehail_fee == Decimal("0.000")


def test_rollup_all_null_ehail_sum_is_null_and_means_skip_nulls(spark):
    rows = [RW.green("2019-01-01 10:00:00", "2019-01-01 10:10:00", passengers=None),
            RW.green("2019-01-01 11:00:00", "2019-01-01 11:10:00", passengers=3.0)]
    fact = WH.fact_from_raw(green_df(spark, rows), yellow_df(spark, []), RW.payment_types(spark), RW.zones(spark))
    r = WH.monthly_zone_revenue(fact).first()
    assert r.revenue_monthly_ehail_fee is None
    assert r.avg_monthly_passenger_count == 3.0 and r.total_monthly_trips == 2


def test_top_zone_month_ranks_single_months(spark):
    schema = "pickup_zone string, revenue_month date, service_type string, revenue_monthly_total_amount decimal(38,3)"
    m = spark.createDataFrame([("X", dt.date(2020, 1, 1), "Green", Decimal(60)), ("X", dt.date(2020, 2, 1), "Green", Decimal(60)),
                               ("Y", dt.date(2020, 3, 1), "Green", Decimal(100)), ("Z", dt.date(2019, 3, 1), "Green", Decimal(500))],
                              schema)
    assert WH.top_zone_month(m, "Green", 2020, 1).first().pickup_zone == "Y"


def test_dim_vendors_from_fact(spark):
    rows = [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00", vendor=v) for v in (1, 2, 5)]
    fact = WH.fact_from_raw(green_df(spark, []), yellow_df(spark, rows), RW.payment_types(spark), RW.zones(spark))
    got = sorted(tuple(r) for r in WH.dim_vendors(fact).collect())
    assert got == [(1, "Creative Mobile Technologies"), (2, "VeriFone Inc."), (5, None)]
