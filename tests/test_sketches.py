"""Sketches against exact answers, PageRank against a dense power iteration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tripmart.jobs import fact_trips as _fact
from tripmart.plans import approximate as AP
from tripmart.plans import graph as GR
from tripmart.sources.feeds import Feeds


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    fact = _fact(spark, f"{data_root}/sf0.01").cache()
    got = AP.approx_fare_quantiles(fact).collect()
    fares = fact.select("service_type", F.trunc(F.to_date("pickup_datetime"), "month").alias("m"),
                        F.col("fare_amount").cast("double").alias("f")).toPandas()
    for r in got:
        in_month = fares.m.isna() if r.month is None else (fares.m == r.month)
        group = fares[(fares.service_type == r.service_type) & in_month]
        vals = np.sort(group.f.dropna().to_numpy())
        n = len(vals)
        assert r.trips == len(group)
        for q, v in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_routes_within_five_percent(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.01")
    feeds = {"yellow": (f.yellow_tripdata, "PULocationID", "DOLocationID"),
             "fhv": (f.fhv_tripdata, "PUlocationID", "DOlocationID")}
    got = {(r.service, r.month): r.routes for r in AP.approx_distinct_routes(feeds).collect()}
    exact = {}
    for svc, (raw, pu, do) in feeds.items():
        rows = raw.groupBy(F.regexp_extract("filename", r"(\d{4}-\d{2})", 1).alias("m")).agg(
            F.count_distinct(F.coalesce(F.col(pu).cast("string"), F.lit("∅")),
                             F.coalesce(F.col(do).cast("string"), F.lit("∅"))).alias("n")).collect()
        exact.update({(svc, r.m): r.n for r in rows})
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n + 1


def test_heavy_routes_cover_every_pair_above_threshold(spark, data_root):
    f = Feeds(spark, f"{data_root}/sf0.01")
    feeds = {"green": (f.green_tripdata, "PULocationID", "DOLocationID"),
             "yellow": (f.yellow_tripdata, "PULocationID", "DOLocationID")}
    top = {(r.pickup_location_id, r.dropoff_location_id): r.trips for r in AP.heavy_routes(feeds).collect()}
    both = f.green_tripdata.select("PULocationID", "DOLocationID").unionByName(
        f.yellow_tripdata.select("PULocationID", "DOLocationID"))
    total = both.count()
    exact = {(r[0], r[1]): r[2] for r in both.groupBy("PULocationID", "DOLocationID").count().collect()}
    assert len(top) <= 50
    for pair, n in exact.items():
        if n > 0.002 * total:
            assert pair in top
    for pair, est in top.items():
        assert exact[pair] <= est <= exact[pair] + 0.0005 * total


def dense_pagerank(nodes, edges, d=0.85, tol=1e-12):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, c in edges:
        w[idx[s], idx[t]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        new = (1 - d) / n + d * (r @ share + dangling / n)
        if np.abs(new - r).max() <= tol:
            return {k: new[i] for k, i in idx.items()}
        r = new


def test_pagerank_matches_dense_iteration(spark):
    # A small made-up trip network: node 4 has no outflow, node 5 is only a pickup with a NULL dropoff.
    trips = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (2, 4), (4, None), (None, 1), (5, None)]
    fact = spark.createDataFrame(trips, "pickup_location_id int, dropoff_location_id int")
    got = {r.location_id: r.score for r in GR.zone_flow_rank(fact).collect()}
    edges = [(s, t, 1.0) for s, t in trips if s is not None and t is not None]
    want = dense_pagerank([1, 2, 3, 4, 5], edges)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_duration_profile_ranks_within_one_percent(spark):
    # Made-up trips: two zone pairs at one hour, durations 1..200 and 5, 5, 50.
    rows = [(1, 2, f"2019-01-01 10:{i % 60:02d}:00", i) for i in range(1, 201)]
    rows += [(3, 4, "2019-01-01 10:00:00", m) for m in (5, 5, 50)]
    fact = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int, t string, "
                                       "trip_duration_minutes bigint").withColumn(
        "pickup_datetime", F.col("t").cast("timestamp_ntz"))
    got = {(r.pickup_location_id, r.dropoff_location_id): r for r in AP.zone_pair_duration_profile(fact).collect()}
    a = got[(1, 2)]
    assert a.trips == 200 and abs(a.minutes_p50 - 100) <= 2 and abs(a.minutes_p90 - 180) <= 2
    b = got[(3, 4)]
    assert (b.trips, b.minutes_p50, b.minutes_p90) == (3, 5.0, 50.0)
