"""Star-schema warehouse: staged feeds, clean trips, the trip fact, dimensions
and the monthly revenue rollup.

The raw-to-fact path is one lazy plan with a single shuffle (the
deduplication); the lookups are joined by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import schemas as S
from tripmart.functions import columns as C
from tripmart.operators import relational as R


#: Columns of the taxi feeds that staging knows, or whose names the fact needs, in small letters.
_KNOWN = {c.lower() for c in (*S.YELLOW_CSV_TYPES, *S.PICKUP_COLUMN.values(), *S.DROPOFF_COLUMN.values(), *S.STAGED_GREEN_COLUMNS, *S.FACT_COLUMNS, "filename")}


def added_columns(raw: DataFrame) -> list[str]:
    """Columns that a taxi feed has gained and no declaration names."""
    return [c for c in raw.columns if c.lower() not in _KNOWN]


def _beyond(df: DataFrame, declared: list[str]) -> list[str]:
    return [c for c in df.columns if c not in declared and c != "pickup_month"]


def stage_yellow(raw: DataFrame, window: tuple | None = None, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type and rename the raw yellow feed; drop records without a vendor.

    Every conversion is strict: a value that cannot be converted fails the
    job. ``window`` optionally keeps pickups in a half-open ``(start, end)``.
    ``keep`` names extra raw columns to carry along unchanged; the later
    steps pass such columns on.
    """
    df = R.drop_null_keys(raw, "VendorID")
    if window is not None:
        df = R.in_window(df, "tpep_pickup_datetime", *window)
    return df.select(
        C.strict_cast("VendorID", "int").alias("vendor_id"),
        C.strict_cast("RatecodeID", "int").alias("rate_code_id"),
        C.strict_cast("PULocationID", "int").alias("pickup_location_id"),
        C.strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        C.strict_cast("tpep_pickup_datetime", S.TS).alias("pickup_datetime"),
        C.strict_cast("tpep_dropoff_datetime", S.TS).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        C.strict_cast("passenger_count", "int").alias("passenger_count"),
        C.money("trip_distance").alias("trip_distance"),
        *[C.money(m).alias(m) for m in S.YELLOW_MONEY],
        C.strict_cast("payment_type", "int").alias("payment_type"),
        *[F.col(c) for c in keep],
    )


def stage_green(raw: DataFrame, window: tuple | None = None, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type and rename the raw green feed; drop records without a vendor.

    Rate code, payment type and trip type arrive as text and are read
    leniently (numeric text rounded, anything else NULL); the passenger
    count is a double rounded half away from zero.
    """
    df = R.drop_null_keys(raw, "VendorID")
    if window is not None:
        df = R.in_window(df, "lpep_pickup_datetime", *window)
    return df.select(
        C.strict_cast("VendorID", "int").alias("vendor_id"),
        C.lenient_int("RatecodeID").alias("rate_code_id"),
        C.strict_cast("PULocationID", "int").alias("pickup_location_id"),
        C.strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        C.strict_cast("lpep_pickup_datetime", S.TS).alias("pickup_datetime"),
        C.strict_cast("lpep_dropoff_datetime", S.TS).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string").alias("store_and_fwd_flag"),
        C.rounded_int("passenger_count").alias("passenger_count"),
        C.money("trip_distance").alias("trip_distance"),
        *[C.money(m).alias(m) for m in S.GREEN_MONEY],
        C.lenient_int("payment_type").alias("payment_type"),
        C.lenient_int("trip_type").alias("trip_type"),
        *[F.col(c) for c in keep],
    )


def stage_fhv(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Stage for-hire trips: drop records without a dispatching base, type the rest.

    ``keep`` names extra raw columns to carry along unchanged.
    """
    df = R.drop_null_keys(raw, "dispatching_base_num")
    return df.select(
        F.col("dispatching_base_num"),
        C.strict_cast("pickup_datetime", S.TS).alias("pickup_datetime"),
        C.strict_cast("dropOff_datetime", S.TS).alias("dropoff_datetime"),
        C.strict_cast("PUlocationID", "int").alias("pickup_location_id"),
        C.strict_cast("DOlocationID", "int").alias("dropoff_location_id"),
        C.strict_cast("SR_Flag", "int").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        *[F.col(c) for c in keep],
    )


def tag_service(staged: DataFrame, service: str) -> DataFrame:
    """Staged trips of one service in the common layout.

    Yellow has no trip type or e-hail fee; it gets trip type 1 and a zero fee.
    """
    if service == "Yellow":
        staged = staged.withColumns({"trip_type": F.lit(1).cast("int"), "ehail_fee": F.lit(0).cast(S.DEC)})
    return staged.withColumn("service_type", F.lit(service)).select(*S.UNIONED_COLUMNS, *_beyond(staged, S.UNIONED_COLUMNS))


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Bag union of staged green and yellow trips, tagged by service; a column that one of them lacks is NULL there."""
    return tag_service(green, "Green").unionByName(tag_service(yellow, "Yellow"), allowMissingColumns=True)


def dedup_earliest_dropoff(trips: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per trip key; the earliest dropoff wins (NULL last), then the
    smallest value of each remaining column in column order (NULL last)."""
    keys = keys or S.TRIP_KEY
    order = R.total_order(trips, [F.col("dropoff_datetime").asc_nulls_last()], set(keys) | {"dropoff_datetime"})
    return R.keep_first(trips, keys, order)


def with_payment_description(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """NULL payment codes become 0; the description comes from the lookup or is 'Unknown'."""
    trips = trips.withColumn("payment_type", C.fill_default("payment_type", 0).cast("int"))
    out = R.left_lookup(
        trips, lookup, F.col("payment_type"), "payment_type", {"description": "__desc"}, max_rows=10_000
    )
    return out.withColumn("payment_type_description", C.fill_default("__desc", "Unknown")).drop("__desc")


def clean_trips(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Keyed, described, deduplicated trips: one row per vendor, pickup time,
    pickup zone and service."""
    deduped = dedup_earliest_dropoff(unioned)
    keyed = deduped.withColumn("trip_id", C.surrogate_key(*S.TRIP_KEY))
    return with_payment_description(keyed, payment_types).select(*S.CLEAN_COLUMNS, *_beyond(unioned, S.UNIONED_COLUMNS))


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: the seed as stored, with its id renamed."""
    return zones.select(
        C.strict_cast("locationid", "int").alias("location_id"),
        F.col("borough"), F.col("zone"), F.col("service_zone"),
    )


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff borough and zone from one zone table joined twice; unmatched trips stay."""
    zd = dim_zones(zones).select("location_id", "borough", "zone")
    zd = R.bounded_broadcast(zd, max_rows=100_000)
    pu = zd.select(F.col("location_id").alias("__pu"), F.col("borough").alias("pickup_borough"),
                   F.col("zone").alias("pickup_zone"))
    do = zd.select(F.col("location_id").alias("__do"), F.col("borough").alias("dropoff_borough"),
                   F.col("zone").alias("dropoff_zone"))
    out = trips.join(pu, trips["pickup_location_id"] == pu["__pu"], "left")
    out = out.join(do, out["dropoff_location_id"] == do["__do"], "left")
    return out.drop("__pu", "__do")


def fact_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """The trip fact in contract column order: zones attached and duration in minutes."""
    out = with_zones(clean, zones)
    out = out.withColumn("trip_duration_minutes", C.duration_minutes("pickup_datetime", "dropoff_datetime"))
    return out.select(*S.FACT_COLUMNS, *_beyond(clean, S.CLEAN_COLUMNS))


def fact_from_raw(green_raw: DataFrame, yellow_raw: DataFrame, payment_types: DataFrame,
                  zones: DataFrame) -> DataFrame:
    """Raw feeds and seeds to the trip fact in one lazy plan."""
    unioned = union_services(stage_green(green_raw), stage_yellow(yellow_raw))
    return fact_trips(clean_trips(unioned, payment_types), zones)


def trip_keys(unioned: DataFrame) -> DataFrame:
    """The distinct trip keys of the staged trips: exactly the fact's rows, keys only.

    Deduplication keeps one row per key and the lookups joined afterwards
    are unique by their keys, so the fact has one row per distinct key.
    Counting keys this way shuffles four columns instead of whole rows,
    and partial aggregation folds repeated keys before the shuffle.
    """
    return unioned.select(*S.TRIP_KEY).distinct()


def vendors_of_trips(unioned: DataFrame) -> DataFrame:
    """The vendor dimension straight from the staged trips.

    Every staged row's key survives deduplication, so the fact holds exactly
    the staged vendors; this skips the deduplication shuffle entirely.
    """
    return dim_vendors(unioned)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Distinct vendors present in the fact, with their published names."""
    vendors = fact.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
    return vendors.select("vendor_id", C.vendor_name("vendor_id").alias("vendor_name"))


def exact_mean(c: str) -> Column:
    """Exact sum over the non-NULL count, as double; NULL when there is none."""
    return (F.sum(c).cast("double") / F.count(c)).cast("double")


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by pickup zone name, calendar month and service.

    A NULL zone becomes 'Unknown Zone' and merges with a zone of that name;
    zones sharing a name merge. Sums are exact decimals; an all-NULL group
    sums to NULL.
    """
    keyed = fact.select(
        C.fill_default("pickup_zone", "Unknown Zone").alias("pickup_zone"),
        C.month_start("pickup_datetime").alias("revenue_month"),
        "service_type", "passenger_count", "trip_distance",
        *[src for _, src in S.REVENUE_SUMS],
    )
    aggs = [F.sum(src).cast("decimal(38,3)").alias(f"revenue_monthly_{name}") for name, src in S.REVENUE_SUMS]
    aggs += [
        F.count(F.lit(1)).alias("total_monthly_trips"),
        exact_mean("passenger_count").alias("avg_monthly_passenger_count"),
        exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    ]
    return keyed.groupBy("pickup_zone", "revenue_month", "service_type").agg(*aggs)


def top_zone_month(monthly: DataFrame, service: str = "Green", year: int = 2020, k: int = 1) -> DataFrame:
    """The ``k`` zone-month rows of one service and year with the highest total revenue.

    Ranks single zone-months (it never sums a zone over the year); ties go
    to the smaller zone name, then the earlier month.
    """
    lo = f"{year:04d}-01-01"
    hi = f"{year + 1:04d}-01-01"
    df = monthly.where(
        (F.col("service_type") == service)
        & (F.col("revenue_month") >= F.lit(lo).cast("date"))
        & (F.col("revenue_month") < F.lit(hi).cast("date"))
    )
    ordered = df.orderBy(
        F.col("revenue_monthly_total_amount").desc_nulls_last(),
        F.col("pickup_zone").asc_nulls_last(),
        F.col("revenue_month").asc_nulls_last(),
    )
    return ordered.limit(k).select("pickup_zone", "revenue_month", "revenue_monthly_total_amount")
