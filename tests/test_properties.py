"""Property tests: deduplication against a brute-force reading of its rule."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import rows as RW
from tripmart import schemas as S
from tripmart.plans import interval as IV
from tripmart.sources import tables as TB
from tripmart.plans import warehouse as WH

BASE = dt.datetime(2019, 1, 1, 10, 0)

row = st.tuples(
    st.sampled_from([1, 2]),                       # vendor
    st.integers(0, 2),                             # pickup minute
    st.sampled_from([1, 2]),                       # pickup zone
    st.one_of(st.none(), st.integers(5, 7)),       # dropoff minute
    st.sampled_from([10.0, 11.0]),                 # fare
    st.one_of(st.none(), st.sampled_from([1, 2])),  # payment code
)


def null_last(v):
    return (v is None, v if v is not None else 0)


def brute_force(raw):
    """Earliest dropoff per key, then smallest other columns in staged order, NULL last."""
    staged = []
    for vendor, pmin, zone, dmin, fare, pay in raw:
        staged.append({
            "vendor_id": vendor, "pickup_datetime": BASE + dt.timedelta(minutes=pmin), "pickup_location_id": zone,
            "dropoff_datetime": None if dmin is None else BASE + dt.timedelta(minutes=dmin),
            "fare_amount": fare, "payment_type": pay,
        })
    best = {}
    for r in staged:
        key = (r["vendor_id"], r["pickup_datetime"], r["pickup_location_id"])
        order = (null_last(r["dropoff_datetime"]), null_last(r["fare_amount"]), null_last(r["payment_type"]))
        if key not in best or order < best[key][0]:
            best[key] = (order, r)
    return sorted((k[0], k[1], k[2], v[1]["dropoff_datetime"], v[1]["fare_amount"], v[1]["payment_type"] or 0)
                  for k, v in best.items())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=12), st.integers(1, 4))
def test_dedup_matches_brute_force(spark, raw, parts):
    built = [RW.yellow((BASE + dt.timedelta(minutes=p)).isoformat(sep=" "),
                       None if d is None else (BASE + dt.timedelta(minutes=d)).isoformat(sep=" "),
                       vendor=v, pu=z, fare=f, payment=pay)
             for v, p, z, d, f, pay in raw]
    y = spark.createDataFrame(built, RW.YELLOW_SCHEMA).repartition(parts)
    u = WH.union_services(WH.stage_green(spark.createDataFrame([], RW.GREEN_SCHEMA)), WH.stage_yellow(y))
    got = sorted((r.vendor_id, r.pickup_datetime, r.pickup_location_id, r.dropoff_datetime, float(r.fare_amount),
                  r.payment_type) for r in WH.clean_trips(u, RW.payment_types(spark)).collect())
    assert got == brute_force(raw)
    assert WH.clean_trips(u, RW.payment_types(spark)).columns == S.CLEAN_COLUMNS


interval_row = st.tuples(
    st.sampled_from(["green", "yellow"]),                                  # service
    st.integers(0, 1),                                                     # pickup minute
    st.sampled_from([1, 2]),                                               # pickup zone
    st.one_of(st.none(), st.sampled_from([10.0, 12.5])),                   # fare
    st.one_of(st.none(), st.sampled_from([0, 1, 7])),                      # payment code
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval_row, min_size=0, max_size=10), st.integers(1, 3))
def test_interval_dedup_matches_brute_force(spark, raw, parts):
    names = {0: "flex_fare", 1: "credit_card"}
    rows = [(BASE + dt.timedelta(minutes=m), BASE + dt.timedelta(minutes=9), z, 3, fare, pay, svc, "2019-01")
            for svc, m, z, fare, pay in raw]
    df = spark.createDataFrame(rows, IV.RAW_SCHEMA).repartition(parts)
    got = sorted((r.pickup_datetime, r.pickup_location_id, r.fare_amount is None, r.fare_amount or 0.0, r.taxi_type,
                  r.payment_type_name or "") for r in
                 IV.stage_interval(df, RW.payments(spark), BASE, BASE + dt.timedelta(days=1)).collect())
    best = {}
    for pickup, dropoff, zone, dzone, fare, pay, svc, _ in rows:
        key = (pickup, dropoff, zone, dzone, fare)
        name = names.get(pay)
        order = (svc, (name is None, name or ""))
        if key not in best or order < best[key][0]:
            best[key] = (order, (pickup, zone, fare is None, fare or 0.0, svc, name or ""))
    assert got == sorted(v for _, v in best.values())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 95), min_size=0, max_size=8), st.lists(st.integers(0, 95), min_size=0, max_size=5),
       st.integers(0, 3), st.integers(1, 3))
def test_window_replacement_touches_only_its_window(spark, stored_hours, batch_hours, start_day, days):
    import tempfile

    from pyspark.sql import functions as F

    schema = "pickup_datetime timestamp_ntz, fare_amount double"
    start = BASE.replace(hour=0) + dt.timedelta(days=start_day)
    end = start + dt.timedelta(days=days)
    stored = [(BASE.replace(hour=0) + dt.timedelta(hours=h), 1.0) for h in stored_hours]
    batch = [(start + dt.timedelta(hours=h % (24 * days)), 2.0) for h in batch_hours]
    path = tempfile.mkdtemp(prefix="window-") + "/t"
    frame = lambda rows: spark.createDataFrame(rows, schema).withColumn("d", F.to_date("pickup_datetime"))
    IV.replace_window(spark, path, frame(stored), "pickup_datetime", BASE.replace(hour=0),
                      BASE.replace(hour=0) + dt.timedelta(days=4), "d")
    for _ in range(2):
        IV.replace_window(spark, path, frame(batch), "pickup_datetime", start, end, "d")
        table = TB.stored_rows(spark, path)
        got = [] if table is None else sorted((r.pickup_datetime, r.fare_amount) for r in table.collect())
        want = sorted([r for r in stored if not (start <= r[0] < end)] + batch)
        assert got == want
