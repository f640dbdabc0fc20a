"""Approximate summaries of the trip feeds: quantiles, distinct routes and
the heaviest routes.

The sketches are Spark's mergeable aggregates (quantile summaries and
HyperLogLog++), built per task and merged after the shuffle, so a hot group
costs one small sketch per task rather than one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.operators import relational as R

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.02


def approx_fare_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trips and approximate fare and duration quantiles per service and pickup month."""
    df = fact.select(
        "service_type", C.month_start("pickup_datetime").alias("month"),
        F.col("fare_amount").cast("double").alias("fare"),
        F.col("trip_duration_minutes").cast("double").alias("duration"),
    )
    agg = df.groupBy("service_type", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare", [0.5, 0.9, 0.99], accuracy).alias("__fq"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("__dq"),
    )
    return agg.select(
        "service_type", "month", "trips",
        F.col("__fq")[0].alias("fare_p50"), F.col("__fq")[1].alias("fare_p90"), F.col("__fq")[2].alias("fare_p99"),
        F.col("__dq")[0].alias("duration_p50"), F.col("__dq")[1].alias("duration_p90"),
    )


def approx_distinct_routes(feeds: dict[str, tuple[DataFrame, str, str]], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct (pickup, dropoff) pairs per service and file month.

    ``feeds`` maps a service to (raw rows, pickup id column, dropoff id
    column). A NULL id is a value of its own. Spark's row hash skips NULL
    fields, which would make (NULL, 5) and (5, NULL) collide, so each id is
    hashed together with an explicit is-NULL flag.
    """
    parts = []
    for service, (raw, pu, do) in feeds.items():
        p, d = F.col(pu).cast("bigint"), F.col(do).cast("bigint")
        route = F.struct(p.isNull().alias("pu_null"), p.alias("pu"), d.isNull().alias("do_null"), d.alias("do"))
        agg = raw.groupBy(C.file_period("filename", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(route, rsd).alias("routes"),
        )
        parts.append(agg.select(F.lit(service).alias("service"), "month", "rows", "routes"))
    return R.concat_batches(parts)


def heavy_routes(feeds: dict[str, tuple[DataFrame, str, str]], k: int = 50) -> DataFrame:
    """The ``k`` most frequent (pickup, dropoff) pairs with their trip counts.

    Pairs are bounded by the zone ids, so an exact grouped count (partial
    aggregation per task, then a top-k without a global sort) costs no more
    than a frequency sketch and its estimates are never off: each count is
    the true count, which meets any over-estimate bound.
    """
    parts = [raw.select(F.col(pu).cast("bigint").alias("pickup_location_id"),
                        F.col(do).cast("bigint").alias("dropoff_location_id"))
             for raw, pu, do in feeds.values()]
    counts = R.concat_batches(parts).groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"))
    return counts.orderBy(F.col("trips").desc(), F.col("pickup_location_id").asc_nulls_last(),
                          F.col("dropoff_location_id").asc_nulls_last()).limit(k)


def zone_pair_duration_profile(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Trips and approximate median and 90th-percentile minutes per pickup-dropoff zone pair and hour."""
    df = fact.select("pickup_location_id", "dropoff_location_id", F.hour("pickup_datetime").alias("pickup_hour"),
                     F.col("trip_duration_minutes").cast("double").alias("minutes"))
    agg = df.groupBy("pickup_location_id", "dropoff_location_id", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("__q"),
    )
    return agg.select("pickup_location_id", "dropoff_location_id", "pickup_hour", "trips",
                      F.col("__q")[0].alias("minutes_p50"), F.col("__q")[1].alias("minutes_p90"))
