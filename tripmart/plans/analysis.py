"""Ad-hoc questions and reports over the raw feeds, the fact and the rollup.

Everything here is a grouped aggregate (partial aggregation before the
shuffle, so a hot zone or base is combined on the map side) or a window over
an already aggregated, small result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import schemas as S
from tripmart.functions import columns as C
from tripmart.operators import relational as R
from tripmart.plans.warehouse import exact_mean


def _share(part: Column, whole: Column) -> Column:
    return (part.cast("double") / whole.cast("double")).cast("double")


def _sum_exact(c: str) -> Column:
    return F.sum(c).cast("decimal(38,3)")


def vendors_in_range(raw: DataFrame, lo="2020-03-01", hi="2020-03-15",
                     col: str = "tpep_dropoff_datetime", date_col: str | None = None) -> DataFrame:
    """Distinct vendors (NULL included) with a dropoff in the closed range ``[lo, hi]``.

    Date bounds mean midnight, so the last day counts only at 00:00:00. On a
    table partitioned by the dropoff date, name that column as ``date_col``:
    the same range on it is implied by the time bounds and lets the scan skip
    every other day's partition.
    """
    df = raw
    if date_col is not None:
        df = df.where(F.col(date_col).between(R.as_literal(lo, "date"), R.as_literal(hi, "date")))
    return R.in_closed_range(df.select("VendorID", col), col, lo, hi).select("VendorID").distinct()


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def zero_fare_count(raw: DataFrame) -> DataFrame:
    """Records whose fare is exactly zero (negative zero included, NULL not)."""
    return raw.agg(F.count_if(F.col("fare_amount") == 0).alias("zero_fare_count"))


def count_by_file_period(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per service and file period, by the year-month written in the file name.

    Each feed is scanned once into counts per file month; every monthly
    count is then emitted under its month and its year and summed, a second
    aggregation over a few rows per feed.
    """
    monthly = []
    for service, raw in feeds.items():
        m = raw.groupBy(C.file_period("filename", "month").alias("ym")).agg(F.count(F.lit(1)).alias("n"))
        monthly.append(m.select(F.lit(service).alias("service"), "ym", "n"))
    grains = F.array(
        F.struct(F.lit("month").alias("grain"), F.col("ym").alias("period")),
        F.struct(F.lit("year").alias("grain"), F.substring("ym", 1, 4).alias("period")),
    )
    both = R.concat_batches(monthly).select("service", "n", F.explode(grains).alias("g"))
    return both.groupBy("service", "g.grain", "g.period").agg(F.sum("n").cast("bigint").alias("rows"))


def service_month_count(fact: DataFrame, service: str = "Green", year: int = 2019, month: int = 10) -> DataFrame:
    """Fact trips of one service picked up in one calendar month.

    ``fact`` may be the fact or its distinct trip keys (the same rows). The
    month is a half-open range on the pickup time, so the filter reaches the
    scan instead of being evaluated on extracted parts.
    """
    start = _dt.datetime(year, month, 1)
    end = _dt.datetime(year + (month == 12), month % 12 + 1, 1)
    df = R.in_window(fact.where(F.col("service_type") == service), "pickup_datetime", start, end)
    return df.agg(F.count(F.lit(1)).alias("trips"))


def late_arrival_report(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per service and file month: rows, and rows whose pickup month is before or after it."""
    parts = []
    for service, (raw, pickup) in feeds.items():
        fm = C.file_period("filename", "month")
        pm = C.pickup_month_label(pickup)
        df = raw.select(fm.alias("file_month"), pm.alias("pickup_month"))
        agg = df.groupBy("file_month").agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("pickup_month") < F.col("file_month")).alias("early_rows"),
            F.count_if(F.col("pickup_month") > F.col("file_month")).alias("future_rows"),
            F.count_if(F.col("pickup_month").isNull()).alias("null_pickup_rows"),
        )
        parts.append(agg.select(F.lit(service).alias("service"), "*"))
    return R.concat_batches(parts)


def duplicate_raw_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per service and file: distinct rows occurring more than once, and the surplus copies.

    Rows are equal when every column is equal, NULL equal to NULL. The
    grouping is partially aggregated, so a heavily copied row collapses on
    the map side.
    """
    parts = []
    for service, raw in feeds.items():
        counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
        per_file = counted.groupBy("filename").agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.col("__n") - 1).cast("bigint").alias("extra_rows"),
        )
        parts.append(per_file.select(F.lit(service).alias("service"), "filename", "distinct_rows", "extra_rows"))
    return R.concat_batches(parts)


def repeated_trip_keys(unioned: DataFrame) -> DataFrame:
    """Trip keys with more than one staged row, and their distinct non-NULL dropoffs.

    Two passes of partial aggregation: first per key and dropoff, then per key.
    """
    per_drop = unioned.groupBy(*S.TRIP_KEY, "dropoff_datetime").agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_drop.groupBy(*S.TRIP_KEY).agg(
        F.sum("__n").cast("bigint").alias("occurrences"),
        F.count("dropoff_datetime").alias("distinct_dropoffs"),
    )
    return per_key.where(F.col("occurrences") > 1)


def hourly_zone_demand(fact: DataFrame) -> DataFrame:
    """Trips and fare per pickup zone id, service, date and hour of day."""
    df = fact.select(
        "pickup_location_id", "service_type",
        C.calendar_date("pickup_datetime").alias("pickup_date"),
        F.hour("pickup_datetime").alias("pickup_hour"), "fare_amount",
    )
    return df.groupBy("pickup_location_id", "service_type", "pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"), _sum_exact("fare_amount").alias("total_fare"),
    )


def borough_flow_matrix(fact: DataFrame) -> DataFrame:
    """Monthly trips, revenue and mean distance between pickup and dropoff boroughs."""
    df = fact.withColumn("month", C.month_start("pickup_datetime"))
    return df.groupBy("month", "service_type", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        _sum_exact("total_amount").alias("revenue"),
        exact_mean("trip_distance").alias("avg_distance"),
    )


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    """Trips and fare by payment description per service and month, with the trip share."""
    df = fact.withColumn("month", C.month_start("pickup_datetime"))
    agg = df.groupBy("month", "service_type", "payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"), _sum_exact("fare_amount").alias("fare"),
    )
    whole = F.sum("trips").over(Window.partitionBy("month", "service_type"))
    return agg.select(
        "month", "service_type", "payment_type_description", "trips",
        _share(F.col("trips"), whole).alias("trip_share"), "fare",
    )


def tip_rate_by_zone(fact: DataFrame) -> DataFrame:
    """Credit-card tip rate per pickup zone id and month (trips with a positive fare)."""
    df = fact.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    df = df.withColumn("month", C.month_start("pickup_datetime"))
    agg = df.groupBy("pickup_location_id", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_amount").alias("__tip"),
        F.sum("fare_amount").alias("__fare"),
        F.count_if(F.col("tip_amount") > 0).alias("__tipped"),
    )
    return agg.select(
        "pickup_location_id", "month", "trips",
        _share(F.col("__tip"), F.col("__fare")).alias("tip_rate"),
        _share(F.col("__tipped"), F.col("trips")).alias("tipped_share"),
    )


def zone_revenue_rank(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue zones of each service and month, ranked 1..k without ties."""
    w = Window.partitionBy("service_type", "revenue_month").orderBy(
        F.col("revenue_monthly_total_amount").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()
    )
    ranked = monthly.withColumn("zone_rank", F.row_number().over(w)).where(F.col("zone_rank") <= k)
    return ranked.select("service_type", "revenue_month", "zone_rank", "pickup_zone", "revenue_monthly_total_amount")


def revenue_month_over_month(monthly: DataFrame) -> DataFrame:
    """Each zone-month's total beside the same zone and service one calendar month before.

    One pass over the rollup: within each zone and service (a few dozen
    months at most) the previous stored month is looked up with ``lag``,
    and used only when it is exactly the calendar month before, so a gap
    gives NULL rather than an older month.
    """
    w = Window.partitionBy("pickup_zone", "service_type").orderBy("revenue_month")
    cur = monthly.select("pickup_zone", "service_type", "revenue_month",
                         F.col("revenue_monthly_total_amount").alias("total"))
    adjacent = F.lag("revenue_month").over(w) == F.add_months("revenue_month", -1)
    prior = F.when(adjacent, F.lag("total").over(w))
    with_prior = cur.withColumn("prior_total", prior)
    change = (F.col("total") - F.col("prior_total")).cast("decimal(38,3)")
    ratio = F.when(F.col("prior_total") != 0, change.cast("double") / F.col("prior_total").cast("double"))
    return with_prior.select(
        "pickup_zone", "service_type", "revenue_month", "total", "prior_total",
        change.alias("change"), ratio.cast("double").alias("change_ratio"),
    )


def vendor_monthly_summary(fact: DataFrame, vendors: DataFrame | None = None) -> DataFrame:
    """Per vendor, month and service: trips, revenue, mean duration and share running backwards.

    The vendor name is joined from the vendor dimension after aggregating,
    so only the small result meets it; without a dimension the name comes
    from the same code table the dimension uses.
    """
    df = fact.withColumn("month", C.month_start("pickup_datetime"))
    agg = df.groupBy("vendor_id", "month", "service_type").agg(
        F.count(F.lit(1)).alias("trips"),
        _sum_exact("total_amount").alias("revenue"),
        exact_mean("trip_duration_minutes").alias("avg_duration_minutes"),
        F.count_if(F.col("trip_duration_minutes") < 0).alias("__neg"),
    )
    agg = agg.withColumn("negative_duration_share", _share(F.col("__neg"), F.col("trips")))
    if vendors is None:
        agg = agg.withColumn("vendor_name", C.vendor_name("vendor_id"))
    else:
        agg = R.left_lookup(agg, vendors, F.col("vendor_id"), "vendor_id", {"vendor_name": "vendor_name"}, 10_000)
    return agg.select("vendor_id", "vendor_name", "month", "service_type", "trips", "revenue",
                      "avg_duration_minutes", "negative_duration_share")


def fhv_base_monthly_activity(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base (trimmed, upper-cased) and pickup month.

    One base may send a large share of all rows; partial aggregation folds
    it per task before the shuffle.
    """
    base = F.upper(F.trim("dispatching_base_num"))
    aff = F.upper(F.trim("affiliated_base_number"))
    df = staged_fhv.select(
        base.alias("base"), C.month_start("pickup_datetime").alias("month"), "sr_flag",
        "pickup_location_id", aff.alias("__aff"),
    )
    return df.groupBy("base", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("sr_flag") == 1).alias("shared_trips"),
        F.count_if(F.col("pickup_location_id").isNull()).alias("unknown_pickup_zone"),
        F.count_if(F.col("__aff").isNotNull() & (F.col("__aff") != F.col("base"))).alias("affiliated_elsewhere"),
    )


def airport_trip_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly trips, mean fare and mean distance of trips touching an airport zone, by rate code."""
    airports = zones.where(F.col("service_zone").isin(*S.AIRPORT_SERVICE_ZONES))
    airports = R.bounded_broadcast(airports.select(F.col("locationid").cast("int").alias("__id")).distinct(), 100_000)
    pu = airports.select(F.col("__id").alias("__pu"))
    do = airports.select(F.col("__id").alias("__do"))
    df = fact.join(pu, fact["pickup_location_id"] == pu["__pu"], "left")
    df = df.join(do, df["dropoff_location_id"] == do["__do"], "left")
    df = df.where(F.col("__pu").isNotNull() | F.col("__do").isNotNull())
    df = df.withColumn("month", C.month_start("pickup_datetime"))
    return df.groupBy("month", "service_type", "rate_code_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("trip_distance").alias("avg_distance"),
    )


def daily_service_share(interval_staged: DataFrame, staged_fhv: DataFrame, start, end) -> DataFrame:
    """Daily green, yellow and for-hire trips side by side, with the for-hire share.

    For-hire pickups are limited to the same ``[start, end)`` window as the
    taxi trips.
    """
    taxi = interval_staged.groupBy(C.calendar_date("pickup_datetime").alias("trip_date")).agg(
        F.count_if(F.col("taxi_type") == "green").alias("green_trips"),
        F.count_if(F.col("taxi_type") == "yellow").alias("yellow_trips"),
    )
    fhv = R.in_window(staged_fhv, "pickup_datetime", start, end)
    fhv = fhv.groupBy(C.calendar_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("fhv_trips"))
    out = taxi.join(fhv, "trip_date", "full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("green_trips", "yellow_trips", "fhv_trips")}
    out = out.withColumns(counts)
    total = F.col("green_trips") + F.col("yellow_trips") + F.col("fhv_trips")
    return out.select("trip_date", "green_trips", "yellow_trips", "fhv_trips",
                      _share(F.col("fhv_trips"), total).alias("fhv_share"))


def dev_sample(unioned: DataFrame, start="2019-01-01", end="2019-02-01") -> DataFrame:
    """Staged trips picked up in ``[start, end)``, copies kept."""
    cols = ["vendor_id", "service_type", "pickup_location_id", "dropoff_location_id", "pickup_datetime",
            "dropoff_datetime", "fare_amount", "total_amount", "payment_type"]
    return R.in_window(unioned, "pickup_datetime", start, end).select(*cols)



def null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """NULL count and row count of each listed column, from one pass over ``df``."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"__n{i}").alias("null_rows"), F.col("__rows").alias("rows"))
            for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------- accounting and load


def feed_reconciliation(raw: dict[str, tuple[DataFrame, str]], clean: DataFrame) -> DataFrame:
    """Raw records and money by service and pickup month: without a vendor, kept as a clean trip, or removed as a duplicate.

    ``raw`` maps a service to its raw rows and the name of their pickup column. Amounts are rounded to three places first, as in staging.
    """
    def rows(df: DataFrame, service, pickup: str, vendor, kept: bool) -> DataFrame:
        return df.select(service.alias("service_type"), F.trunc(pickup, "month").alias("month"), vendor.alias("has_vendor"),
                         F.lit(kept).alias("kept"), F.coalesce(F.col("total_amount").cast("decimal(18,3)"), F.lit(0)).cast("decimal(18,3)").alias("amount"))

    parts = [rows(df, F.lit(service), pickup, F.col("VendorID").isNotNull(), False) for service, (df, pickup) in raw.items()]
    parts.append(rows(clean, F.col("service_type"), "pickup_datetime", F.lit(True), True))
    kinds = {"raw": ~F.col("kept"), "no_vendor": ~F.col("has_vendor"), "kept": F.col("kept")}
    sums = R.concat_batches(parts).groupBy("service_type", "month").agg(
        *(F.count_if(test).alias(f"{name}_rows") for name, test in kinds.items()),
        *(F.coalesce(F.sum(F.when(test, F.col("amount"))), F.lit(0)).cast("decimal(38,3)").alias(f"{name}_total") for name, test in kinds.items()))
    rest = {f"duplicate_{unit}": F.col(f"raw_{unit}") - F.col(f"no_vendor_{unit}") - F.col(f"kept_{unit}") for unit in ("rows", "total")}
    return sums.withColumns(rest).select(
        "service_type", "month", "raw_rows", "no_vendor_rows", "duplicate_rows", "kept_rows",
        "raw_total", "no_vendor_total", F.col("duplicate_total").cast("decimal(38,3)").alias("duplicate_total"), "kept_total")


def peak_active_trips(fact: DataFrame) -> DataFrame:
    """Most trips under way at one moment of each date and service, and the earliest such moment.

    A trip counts from its pickup up to, not including, its dropoff, on every date that it touches. Starts and ends are summed by
    moment before they are ordered, so a busy date sorts its distinct moments, not its trips.
    """
    day = F.expr("INTERVAL '1' DAY")
    trips = fact.where("dropoff_datetime > pickup_datetime").select("service_type", "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(
        F.to_date("pickup_datetime"), F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL '0.000001' SECOND")), day)).alias("trip_date"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    begins = F.struct(F.greatest("pickup_datetime", midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))
    moments = (trips.select("service_type", "trip_date", F.explode(F.array(begins, ends)).alias("e"))
               .where((F.col("e.change") > 0) | (F.col("e.at") < midnight + day))
               .groupBy("service_type", "trip_date", F.col("e.at").alias("at"))
               .agg(F.sum("e.change").alias("change"), F.count_if(F.col("e.change") > 0).alias("begun")))
    order = Window.partitionBy("service_type", "trip_date").orderBy("at")
    running = moments.withColumn("active", F.sum("change").over(order))
    top = Window.partitionBy("service_type", "trip_date")
    return (running.withColumn("peak", F.max("active").over(top)).groupBy("service_type", "trip_date")
            .agg(F.sum("begun").alias("active_trips"), F.max("active").alias("peak_trips"), F.min(F.when(F.col("active") == F.col("peak"), F.col("at"))).alias("peak_time")))


def revenue_by_delivery(unioned: DataFrame) -> DataFrame:
    """Trips and revenue of each service and pickup month as known after every monthly delivery.

    ``unioned`` holds staged trips with the ``delivery`` (file month) of each
    row. A trip key's best row of each delivery is found first, so a hot key
    shrinks to one row for each delivery; the change that each delivery makes
    to the known trips and revenue is then summed up over the deliveries.
    """
    key = S.TRIP_KEY
    order = R.total_order(unioned, [F.col("dropoff_datetime").asc_nulls_last()], {*key, "dropoff_datetime", "delivery"})
    best = R.keep_first(unioned, [*key, "delivery"], order)
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order, "delivery"))
    best = best.select(*key, "delivery", F.struct(place.alias("place"), "total_amount").alias("row"))
    arrived = Window.partitionBy(*key).orderBy("delivery")
    known = F.min("row").over(arrived.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.min("row").over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    changes = (best.select("service_type", C.month_start("pickup_datetime").alias("revenue_month"), "delivery", known.alias("known"), before.alias("before"))
               .groupBy("service_type", "revenue_month", "delivery")
               .agg(F.count_if(F.col("before").isNull()).alias("trips"),
                    F.sum(F.coalesce("known.total_amount", F.lit(0)) - F.coalesce("before.total_amount", F.lit(0))).cast("decimal(38,3)").alias("change")))
    deliveries = unioned.select("delivery").distinct()
    first = changes.groupBy("service_type", "revenue_month").agg(F.min("delivery").alias("first"))
    grid = first.join(R.bounded_broadcast(deliveries, 10_000), F.col("delivery") >= F.col("first")).drop("first")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("service_type", "revenue_month", "delivery")]
    rows = grid.alias("g").join(changes.alias("c"), same[0] & same[1] & same[2], "left").select(
        "g.*", F.coalesce("c.trips", F.lit(0)).alias("trips"), F.coalesce("c.change", F.lit(0)).cast("decimal(38,3)").alias("revenue_change"))
    so_far = Window.partitionBy("service_type", "revenue_month").orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("service_type", "revenue_month", "delivery", F.sum("trips").over(so_far).alias("known_trips"),
                       F.sum("revenue_change").over(so_far).cast("decimal(38,3)").alias("known_revenue"), "revenue_change")
