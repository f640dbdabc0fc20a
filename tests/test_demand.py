"""Next pickups, spells, forecasts and known revenue against plain readings of their rules. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.rows import counted_rows
from tripmart import jobs
from tripmart.functions import columns as C
from tripmart.plans import analysis as AN
from tripmart.plans import demand as DE
from tripmart.plans import warehouse as WH
from tripmart.sources.feeds import Feeds

BASE = dt.datetime(2019, 12, 30, 22)


def test_next_pickups_match_a_search_over_all_trips(spark):
    draw = random.Random(4)
    trips = []
    for i in range(400):
        start = BASE + dt.timedelta(hours=draw.choice([0, 1, 2, 3, 26, 27, 80]), minutes=draw.randint(0, 3))
        end = start + dt.timedelta(minutes=draw.choice([-1500, -2, 0, 1, 2, 30, 1500]), microseconds=draw.choice([0, 0, 500_000]))
        trips.append((f"t{i:03d}", draw.choice(["Green", "Yellow"]), draw.choice([None, 1, 2, 3, 4]), draw.choice([None, 1, 2, 3]), draw.choice([start] * 9 + [None]), draw.choice([end] * 9 + [None])))
    fact = spark.createDataFrame(trips, "trip_id string, service_type string, pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {r.trip_id: (r.next_trip_id, r.next_pickup_datetime, r.wait_seconds) for r in DE.next_pickups(fact.repartition(5)).collect()}
    want = {}
    for tid, service, _, zone, _, end in trips:
        later = [(s, i) for i, svc, z, _, s, _ in trips if end and s and zone and svc == service and z == zone and s >= end and i != tid]
        at, i = min(later, default=(None, None))
        want[tid] = (i, at, at and math.floor((at - end).total_seconds()))
    assert got == want


def test_next_pickups_derive_the_trips_at_most_twice(spark):
    trips = [(f"t{i}", i % 3, i % 4, BASE + dt.timedelta(minutes=i), BASE + dt.timedelta(minutes=i + 7)) for i in range(100)]
    fact, read = counted_rows(spark, trips, "trip_id string, pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert len(DE.next_pickups(fact.withColumn("service_type", F.lit("Green"))).collect()) == len(trips)
    assert read.value <= 2 * len(trips)


def test_spells_match_a_plain_loop(spark):
    draw = random.Random(6)
    hours = 24 * 40
    start = dt.datetime(2019, 12, 20)
    trips = [(zone, start + dt.timedelta(hours=h, minutes=5)) for zone in (1, 2, None) for h in range(-3, hours + 3) for _ in range(draw.choice([0, 0, 1, 3]))]
    out = DE.activity_spells(spark.createDataFrame(trips, "pickup_location_id int, pickup_datetime timestamp_ntz"), "2019-12-20", "2020-01-29")
    want = set()
    for zone in (1, 2, None):
        counts = [sum(z == zone and t == start + dt.timedelta(hours=h, minutes=5) for z, t in trips) for h in range(hours)]
        busy = [n * hours > sum(counts) for n in counts]
        first = 0
        for h in range(1, hours + 1):
            if h == hours or busy[h] != busy[first]:
                want.add((zone, start + dt.timedelta(hours=first), "busy" if busy[first] else "quiet", h - first, sum(counts[first:h])))
                first = h
    assert set(map(tuple, out.collect())) == want


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return jobs.fact_trips(spark, f"{data_root}/sf0.01").checkpoint()


def test_forecast_beats_last_week_and_does_not_look_ahead(spark, fact):
    month = dt.date(2020, 12, 1)
    found = DE.demand_forecast(fact, month).checkpoint()
    assert found.count() == fact.where("pickup_datetime < '2020-12-01'").select("pickup_location_id", "service_type").distinct().count() * 31
    assert found.where("forecast IS NULL OR forecast < 0").isEmpty()
    week = fact.where("pickup_datetime >= '2020-11-24' AND pickup_datetime < '2020-12-01'").groupBy(
        "pickup_location_id", "service_type", F.dayofweek("pickup_datetime").alias("weekday")).agg(F.count(F.lit(1)).alias("naive"))
    both = found.withColumn("weekday", F.dayofweek("trip_date")).join(week, ["pickup_location_id", "service_type", "weekday"], "left").fillna(0, ["naive"])
    ours, naive = both.agg(F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("trips"), 2))), F.sqrt(F.avg(F.pow(F.col("naive") - F.col("trips"), 2)))).first()
    assert ours < naive
    blind = DE.demand_forecast(fact.where("pickup_datetime < '2020-12-01'"), month)
    assert rows_of_spark(blind.drop("trips")) == rows_of_spark(found.drop("trips"))


def test_known_revenue_matches_clean_trips_after_each_delivery(spark, data_root):
    f = Feeds(spark, f"{data_root}/odd")
    dated = [raw.withColumn("delivery", C.file_period("filename", "month")) for raw in (f.green_tripdata, f.yellow_tripdata)]
    stage = lambda green, yellow: WH.union_services(WH.stage_green(green, keep=["delivery"]), WH.stage_yellow(yellow, keep=["delivery"]))
    got = AN.revenue_by_delivery(stage(*dated)).checkpoint()
    for delivery in ("2019-01", "2019-08", "2020-12"):
        clean = WH.clean_trips(stage(*(raw.where(F.col("delivery") <= delivery) for raw in dated)).drop("delivery"), f.payment_type_lookup)
        want = clean.groupBy("service_type", C.month_start("pickup_datetime")).agg(F.count(F.lit(1)), F.sum("total_amount"))
        assert rows_of_spark(got.where(F.col("delivery") == delivery).select("service_type", "revenue_month", "known_trips", "known_revenue")) == rows_of_spark(want)
    change = F.sum("revenue_change").over(DE.Window.partitionBy("service_type", "revenue_month").orderBy("delivery"))
    assert got.withColumn("sum", change).where("sum != known_revenue").isEmpty()
