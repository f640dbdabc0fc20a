"""Validation of raw and built trip tables: quarantine with reasons, rule
counts, orphan zones, unaccepted codes, freshness and the fact contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas as S
from tripmart.functions import columns as C
from tripmart.operators import quality as Q
from tripmart.operators import relational as R

# Reasons a raw record is quarantined, in the order they are tested.
RAW_RULES = (
    "vendor_missing", "pickup_missing", "dropoff_before_pickup", "pickup_outside_file_month",
    "unknown_zone", "negative_fare", "bad_code",
)

_GREEN_CODES = ("RatecodeID", "payment_type", "trip_type")


def _zone_ids(zones: DataFrame) -> DataFrame:
    ids = zones.select(F.col("locationid").cast("bigint").alias("__zone")).where(F.col("__zone").isNotNull())
    return R.bounded_broadcast(ids.distinct(), 100_000)


def _flag_known(df: DataFrame, zones: DataFrame, col: str, flag: str) -> DataFrame:
    ids = _zone_ids(zones).select(F.col("__zone").alias(flag))
    return df.join(ids, F.col(col).cast("bigint") == F.col(flag), "left")


def raw_with_reasons(raw: DataFrame, service: str, zones: DataFrame) -> DataFrame:
    """Raw rows of one taxi feed with ``reasons``: the sorted rules each row breaks."""
    pickup, dropoff = S.PICKUP_COLUMN[service], S.DROPOFF_COLUMN[service]
    df = _flag_known(raw, zones, "PULocationID", "__pu_ok")
    df = _flag_known(df, zones, "DOLocationID", "__do_ok")
    pu, do = F.col(pickup), F.col(dropoff)
    if service == "green":
        numeric = [C.lenient_int(c).isNotNull() for c in _GREEN_CODES]
        bad_code = ~(numeric[0] & numeric[1] & numeric[2])
    else:
        bad_code = F.lit(False)
    rules = {
        "vendor_missing": F.col("VendorID").isNull(),
        "pickup_missing": pu.isNull(),
        "dropoff_before_pickup": do < pu,
        "pickup_outside_file_month": C.pickup_month_label(pu) != C.file_period("filename", "month"),
        "unknown_zone": F.col("__pu_ok").isNull() | F.col("__do_ok").isNull(),
        "negative_fare": F.col("fare_amount") < 0,
        "bad_code": bad_code,
    }
    flags = [F.when(F.coalesce(rules[r], F.lit(False)), F.lit(r)) for r in RAW_RULES]
    reasons = F.array_sort(F.array_compact(F.array(*flags)))
    return df.withColumn("reasons", reasons).drop("__pu_ok", "__do_ok")


def split_valid_and_quarantine(raw: DataFrame, service: str, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, quarantined rows with service, file, pickup, fare and reasons)."""
    flagged = raw_with_reasons(raw, service, zones)
    valid = flagged.where(F.size("reasons") == 0).drop("reasons")
    bad = flagged.where(F.size("reasons") > 0).select(
        F.lit(service).alias("service"), "filename",
        F.col(S.PICKUP_COLUMN[service]).alias("pickup_datetime"), "fare_amount", "reasons",
    )
    return valid, bad


def negative_value_checks(fact: DataFrame) -> DataFrame:
    """Negative money, and non-positive distance and passengers, counted per column in one pass."""
    money = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
             "improvement_surcharge", "total_amount"]
    rules = [(c, "non_negative", F.col(c) < 0) for c in money]
    rules += [(c, "positive", F.col(c) <= 0) for c in ("trip_distance", "passenger_count")]
    wide = fact.agg(*[F.count_if(cond).alias(f"__v{i}") for i, (_, _, cond) in enumerate(rules)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"__v{i}").alias("violations"))
            for i, (c, rule, _) in enumerate(rules)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def unaccepted_codes(unioned: DataFrame) -> DataFrame:
    """(column, value) pairs outside the documented code lists, with occurrences; NULL passes.

    One pass: each row emits only its out-of-list codes, which are then
    counted with partial aggregation.
    """
    outs = []
    for col, values in S.ACCEPTED_CODES.items():
        bad = F.col(col).isNotNull() & ~F.col(col).isin(*values)
        outs.append(F.when(bad, F.struct(F.lit(col).alias("column_name"),
                                         F.col(col).cast("string").alias("value"))))
    found = unioned.select(F.explode(F.array_compact(F.array(*outs))).alias("c")).select("c.*")
    return found.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def orphan_zone_trips(fact: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Fact trips whose non-NULL pickup or dropoff zone id has no zone row, per side and id.

    One pass over the fact: each trip yields its (side, id) pairs, which
    meet the broadcast zone ids once and are then counted.
    """
    ids = R.bounded_broadcast(zones_dim.select(F.col("location_id").alias("__id")).distinct(), 100_000)
    sides = F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("pickup_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_location_id").alias("location_id")),
    )
    pairs = fact.select(F.explode(sides).alias("p")).select("p.*").where(F.col("location_id").isNotNull())
    orphans = pairs.join(ids, F.col("location_id") == F.col("__id"), "left_anti")
    return orphans.groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips"))


def source_freshness(feeds: dict[str, tuple[DataFrame, str]], as_of="2021-01-02 00:00:00",
                     warn_hours: int = 24, error_hours: int = 48) -> DataFrame:
    """Age of each feed's latest pickup against warn and error thresholds."""
    parts = [Q.check_freshness(raw.select(F.col(col).alias("pickup")), "pickup", as_of, warn_hours, error_hours,
                               name=feed)
             for feed, (raw, col) in feeds.items()]
    return R.concat_batches(parts).select(
        "feed", F.col("latest_pickup").cast(S.TS).alias("latest_pickup"), "age_hours", "status")


def contract_findings(spark: SparkSession, df: DataFrame, contract=S.FACT_CONTRACT) -> DataFrame:
    """The schema differences of ``df`` against a declared layout, as a small table."""
    return spark.createDataFrame(Q.check_contract(df, contract), Q.CONTRACT_FINDINGS)


def quarantine_trend(feeds: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Raw records breaking each rule, per service and file month, to watch feed quality over time.

    A record breaking several rules counts once under each.
    """
    parts = []
    for service, raw in feeds.items():
        flagged = raw_with_reasons(raw, service, zones)
        parts.append(flagged.select(F.lit(service).alias("service"),
                                    C.file_period("filename", "month").alias("file_month"),
                                    F.explode("reasons").alias("rule")))
    return R.concat_batches(parts).groupBy("service", "file_month", "rule").agg(F.count(F.lit(1)).alias("rows"))
