"""Data-quality checks: each passes on clean rows and counts planted defects exactly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import rows as RW
from tripmart import schemas as S
from tripmart.operators import quality as Q
from tripmart.plans import validation as VA
from tripmart.plans import warehouse as WH


def test_row_checks(spark):
    df = spark.createDataFrame([(1, "Green", 5), (2, "Yellow", 0), (None, "Blue", -1), (4, None, None)],
                               "id int, service string, n int")
    assert Q.check_not_null(df, "id").count() == 1
    assert Q.check_accepted_values(df, "service", ["Green", "Yellow"]).count() == 1
    assert Q.check_non_negative(df, "n").count() == 1
    assert Q.check_positive(df, "n").count() == 2
    assert Q.check_scalar(df, F.count(F.lit(1)), 4).first().passed


def test_unique_counts_distinct_repeated_values_and_ignores_null(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,), (None,), (None,)], "k int")
    assert Q.check_unique(df, "k").count() == 2


def test_a_suite_shuffles_numbers_instead_of_long_keys(spark, monkeypatch):
    """The keys are made up for the test; only the repeated ones may be compared as text."""
    compared, compare = [], Q.check_unique_combination
    monkeypatch.setattr(Q, "check_unique_combination", lambda df, cols: compared.append(df.count()) or compare(df, cols))
    keys = spark.range(1000).select(F.when(F.col("id") >= 3, F.sha2(F.col("id").cast("string"), 256)).when(F.col("id") < 2, "twice").alias("k"))
    result = Q.run_suite({"t": keys}, [Q.Check("t", "unique", ("k",))]).first()
    assert (result.failures, result.status) == (1, "fail") and compared == [2]


def test_relationship_reports_orphans_only(spark):
    child = spark.createDataFrame([(1,), (999,), (None,), (999,)], "z int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert Q.check_relationship(child, "z", parent, "id").count() == 2


def test_suite_fuses_checks_and_reports_status(spark):
    t = spark.createDataFrame([(1, "Green"), (1, "Blue"), (None, "Yellow")], "id int, service string")
    p = spark.createDataFrame([(1,)], "id int")
    checks = [Q.Check("t", "not_null", ("id",)), Q.Check("t", "unique", ("id",)),
              Q.Check("t", "accepted_values", ("service",), ("Green", "Yellow")),
              Q.Check("t", "relationships", ("id",), parent="p", parent_key="id"),
              Q.Check("p", "not_null", ("id",))]
    got = {(r.table_name, r.check_name): (r.failures, r.status) for r in Q.run_suite({"t": t, "p": p}, checks).collect()}
    assert got == {("t", "not_null"): (1, "fail"), ("t", "unique"): (1, "fail"), ("t", "accepted_values"): (1, "fail"),
                   ("t", "relationships"): (0, "pass"), ("p", "not_null"): (0, "pass")}


def test_freshness_thresholds(spark):
    as_of = dt.datetime(2021, 1, 2)
    ages = {"a": 24, "b": 25, "c": 49}
    feeds = {k: (spark.createDataFrame([(as_of - dt.timedelta(hours=h),)], "p timestamp_ntz"), "p") for k, h in ages.items()}
    feeds["empty"] = (spark.createDataFrame([], "p timestamp_ntz"), "p")
    got = {r.feed: (r.age_hours, r.status) for r in VA.source_freshness(feeds, as_of).collect()}
    assert got == {"a": (24, "pass"), "b": (25, "warn"), "c": (49, "error"), "empty": (None, "error")}


def test_contract_findings(spark):
    fact = spark.createDataFrame([], S.FACT_CONTRACT)
    assert VA.contract_findings(spark, fact).count() == 0
    cols = [F.col(c).cast("bigint").alias("PASSENGER_COUNT") if c == "passenger_count" else F.col(c)
            for c in fact.columns if c != "trip_duration_minutes"]
    altered = fact.select(*cols, F.lit("x").alias("note"))
    got = {(r.column_name.lower(), r.finding) for r in VA.contract_findings(spark, altered).collect()}
    assert got == {("trip_duration_minutes", "missing"), ("note", "extra"), ("passenger_count", "type")}


def test_raw_validation_reasons(spark):
    g = [RW.green("2019-01-01 10:00:00", "2019-01-01 09:00:00", rate="NA", pu=999, fare=-1.0),
         RW.green("2019-02-01 10:00:00", "2019-02-01 10:10:00", filename="green_tripdata_2019-02.csv.gz"),
         RW.green(None, "2019-01-01 10:00:00", vendor=None)]
    valid, bad = VA.split_valid_and_quarantine(spark.createDataFrame(g, RW.GREEN_SCHEMA), "green", RW.zones(spark))
    assert valid.count() == 1
    reasons = sorted(r.reasons for r in bad.collect())
    assert reasons == [["bad_code", "dropoff_before_pickup", "negative_fare", "unknown_zone"],
                       ["pickup_missing", "vendor_missing"]]


def test_negative_and_unaccepted_codes(spark):
    y = [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00", fare=-5.0, passengers=0, rate=99, vendor=5),
         RW.yellow("2019-01-01 11:00:00", "2019-01-01 11:10:00")]
    yd = spark.createDataFrame(y, RW.YELLOW_SCHEMA)
    fact = WH.fact_from_raw(spark.createDataFrame([], RW.GREEN_SCHEMA), yd, RW.payment_types(spark), RW.zones(spark))
    neg = {r.column_name: r.violations for r in VA.negative_value_checks(fact).collect()}
    assert neg["fare_amount"] == 1 and neg["passenger_count"] == 1 and neg["total_amount"] == 1 and neg["tip_amount"] == 0
    u = WH.union_services(WH.stage_green(spark.createDataFrame([], RW.GREEN_SCHEMA)), WH.stage_yellow(yd))
    codes = {(r.column_name, r.value): r.rows for r in VA.unaccepted_codes(u).collect()}
    assert codes == {("rate_code_id", "99"): 1, ("vendor_id", "5"): 1}


def test_orphan_zones(spark):
    y = [RW.yellow("2019-01-01 10:00:00", "2019-01-01 10:10:00", pu=999, do=1),
         RW.yellow("2019-01-01 11:00:00", "2019-01-01 11:10:00", pu=999, do=300)]
    fact = WH.fact_from_raw(spark.createDataFrame([], RW.GREEN_SCHEMA), spark.createDataFrame(y, RW.YELLOW_SCHEMA),
                            RW.payment_types(spark), RW.zones(spark))
    got = {(r.side, r.location_id): r.trips for r in VA.orphan_zone_trips(fact, WH.dim_zones(RW.zones(spark))).collect()}
    assert got == {("pickup", 999): 2, ("dropoff", 300): 1}
    assert dict(fact.dtypes)["trip_duration_minutes"] == "bigint"
    assert isinstance(fact.schema["pickup_datetime"].dataType, T.TimestampNTZType)
