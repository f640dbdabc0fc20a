"""Runnable jobs over a data folder holding the raw feeds and seeds.

Each job takes a ``SparkSession`` and the folder, reads the tables it needs
lazily and returns a DataFrame; nothing is collected. Jobs that store
tables write under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import analysis as AN
from tripmart.plans import approximate as AP
from tripmart.plans import demand as DE
from tripmart.plans import graph as GR
from tripmart.plans import models as ML
from tripmart.plans import build as BU
from tripmart.plans import interval as IV
from tripmart.plans import validation as VA
from tripmart.plans import warehouse as WH
from tripmart.functions import columns as C
from tripmart.operators import quality as Q
from tripmart.operators import relational as R
from tripmart.sources import files as FI
from tripmart.sources import tables as TB
from tripmart.sources.feeds import Feeds


def _fact(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return WH.fact_from_raw(f.green_tripdata, f.yellow_tripdata, f.payment_type_lookup, f.taxi_zone_lookup)


def stage_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw yellow feed typed and renamed; records without a vendor dropped."""
    return WH.stage_yellow(Feeds(spark, root).yellow_tripdata)


def stage_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw green feed typed and renamed, code text read leniently."""
    return WH.stage_green(Feeds(spark, root).green_tripdata)


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire records with a dispatching base, typed."""
    return WH.stage_fhv(Feeds(spark, root).fhv_tripdata)


def union_trip_services(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips stacked and tagged by service."""
    f = Feeds(spark, root)
    return WH.union_services(WH.stage_green(f.green_tripdata), WH.stage_yellow(f.yellow_tripdata))


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, payment-described, deduplicated trips."""
    f = Feeds(spark, root)
    unioned = WH.union_services(WH.stage_green(f.green_tripdata), WH.stage_yellow(f.yellow_tripdata))
    return WH.clean_trips(unioned, f.payment_type_lookup)


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """The 27-column trip fact."""
    return _fact(spark, root)


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension from the zone seed."""
    return WH.dim_zones(Feeds(spark, root).taxi_zone_lookup)


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendors present in the fact, named (read from the staged trips, whose vendors the fact keeps)."""
    return WH.vendors_of_trips(union_trip_services(spark, root))


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue by pickup zone name and service."""
    return WH.monthly_zone_revenue(_fact(spark, root))


def top_zone_month(spark: SparkSession, root: str, service: str = "Green", year: int = 2020,
                   k: int = 1) -> DataFrame:
    """Best zone-month of one service and year by total revenue."""
    return WH.top_zone_month(WH.monthly_zone_revenue(_fact(spark, root)), service, year, k)


def _taxi_feeds(f: Feeds) -> dict[str, DataFrame]:
    return {"green": f.green_tripdata, "yellow": f.yellow_tripdata}


def _all_feeds(f: Feeds) -> dict[str, DataFrame]:
    return {"green": f.green_tripdata, "yellow": f.yellow_tripdata, "fhv": f.fhv_tripdata}


def vendors_in_dropoff_range(spark: SparkSession, root: str, lo: str = "2020-03-01",
                             hi: str = "2020-03-15") -> DataFrame:
    """Distinct yellow vendors with a dropoff in a closed date range."""
    return AN.vendors_in_range(Feeds(spark, root).yellow_tripdata, lo, hi)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three raw feeds and of the fact."""
    f = Feeds(spark, root)
    parts = [AN.row_count(getattr(f, t), t) for t in ("green_tripdata", "yellow_tripdata", "fhv_tripdata")]
    parts.append(AN.row_count(WH.trip_keys(union_trip_services(spark, root)), "fact_trips"))
    return R.concat_batches(parts)


def zero_fare_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow records with a fare of exactly zero."""
    return AN.zero_fare_count(Feeds(spark, root).yellow_tripdata)


def count_by_file_period(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per service and file month or year."""
    return AN.count_by_file_period(_all_feeds(Feeds(spark, root)))


def service_month_trip_count(spark: SparkSession, root: str, service: str = "Green", year: int = 2019,
                             month: int = 10) -> DataFrame:
    """Fact trips of one service in one pickup month, counted as distinct trip keys."""
    return AN.service_month_count(WH.trip_keys(union_trip_services(spark, root)), service, year, month)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and file month picked up before or after that month."""
    f = Feeds(spark, root)
    return AN.late_arrival_report({
        "green": (f.green_tripdata, "lpep_pickup_datetime"),
        "yellow": (f.yellow_tripdata, "tpep_pickup_datetime"),
        "fhv": (f.fhv_tripdata, "pickup_datetime"),
    })


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies per raw feed and source file."""
    return AN.duplicate_raw_rows(_all_feeds(Feeds(spark, root)))


def repeated_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Trip keys with more than one staged row before deduplication."""
    return AN.repeated_trip_keys(union_trip_services(spark, root))


def hourly_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips per pickup zone, service, date and hour."""
    return AN.hourly_zone_demand(_fact(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and revenue between boroughs."""
    return AN.borough_flow_matrix(_fact(spark, root))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Payment description shares per service and month."""
    return AN.payment_mix_by_month(_fact(spark, root))


def tip_rate_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Credit-card tip rate per pickup zone and month."""
    return AN.tip_rate_by_zone(_fact(spark, root))


def zone_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Top five zones by revenue per service and month."""
    return AN.zone_revenue_rank(WH.monthly_zone_revenue(_fact(spark, root)))


def revenue_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Zone revenue beside the previous calendar month's."""
    return AN.revenue_month_over_month(WH.monthly_zone_revenue(_fact(spark, root)))


def vendor_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, month and service: trips, revenue and durations."""
    return AN.vendor_monthly_summary(_fact(spark, root))


def fhv_base_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips per dispatching base and month."""
    return AN.fhv_base_monthly_activity(WH.stage_fhv(Feeds(spark, root).fhv_tripdata))


def fhv_staged_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of staged for-hire records."""
    return WH.stage_fhv(Feeds(spark, root).fhv_tripdata).agg(F.count(F.lit(1)).alias("trips"))


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly airport trips by rate code."""
    return AN.airport_trip_summary(_fact(spark, root), Feeds(spark, root).taxi_zone_lookup)


def dev_sample_month(spark: SparkSession, root: str, start: str = "2019-01-01",
                     end: str = "2019-02-01") -> DataFrame:
    """Staged trips of January 2019 only, filtered before typing so the scan prunes."""
    f = Feeds(spark, root)
    unioned = WH.union_services(WH.stage_green(f.green_tripdata, (start, end)),
                                WH.stage_yellow(f.yellow_tripdata, (start, end)))
    return AN.dev_sample(unioned, start, end)


# ---------------------------------------------------------------- interval pipeline

PERIOD_START = "2019-01-01"
PERIOD_END = "2021-01-01"


def _window_rows(f: Feeds, start, end, services=IV.DEFAULT_SERVICES) -> DataFrame:
    months = IV.months_touching_window(start, end)
    IV.require_months(IV.landed_files(f.spark, _taxi_feeds(f), services), months)
    return IV.read_month_range(_taxi_feeds(f), start, end, services, months, pickup_window=(start, end))


def ingest_month_range(spark: SparkSession, root: str, start: str = "2019-01-01", end: str = "2020-12-31",
                       services: tuple[str, ...] = IV.DEFAULT_SERVICES) -> DataFrame:
    """Replace the raw ingestion table with every month touching [start, end] and read it back."""
    dst = TB.new_work_dir(spark, "ingest_month_range")
    return IV.ingest_trips(spark, _taxi_feeds(Feeds(spark, root)), f"{dst}/raw_trips", start, end, services)


def stage_interval_trips(spark: SparkSession, root: str, start: str = PERIOD_START,
                         end: str = PERIOD_END) -> DataFrame:
    """Deduplicated, payment-named trips of one half-open window."""
    f = Feeds(spark, root)
    return IV.stage_interval(_window_rows(f, start, end), f.payment_lookup, start, end)


def daily_trips_report(spark: SparkSession, root: str, start: str = PERIOD_START,
                       end: str = PERIOD_END) -> DataFrame:
    """Daily trips, total and mean fare of one window by service and payment name."""
    return IV.daily_trips_report(stage_interval_trips(spark, root, start, end), start, end)


def interval_run(spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END,
                 services: tuple[str, ...] = IV.DEFAULT_SERVICES) -> DataFrame:
    """One stored run over a window; returns the stored daily report."""
    f = Feeds(spark, root)
    dst = TB.new_work_dir(spark, "interval_run")
    return IV.interval_run(spark, _taxi_feeds(f), f.payment_lookup, dst, start, end, services)


def interval_backfill(spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END,
                      services: tuple[str, ...] = IV.DEFAULT_SERVICES) -> DataFrame:
    """Calendar-month windows over the period; returns the stored staged trips."""
    f = Feeds(spark, root)
    dst = TB.new_work_dir(spark, "interval_backfill")
    IV.backfill(spark, _taxi_feeds(f), f.payment_lookup, dst, start, end, services)
    return IV.stored_staged(spark, dst)


def daily_service_share(spark: SparkSession, root: str, start: str = PERIOD_START,
                        end: str = PERIOD_END) -> DataFrame:
    """Daily green, yellow and for-hire trips with the for-hire share."""
    f = Feeds(spark, root)
    staged = IV.stage_interval(_window_rows(f, start, end), f.payment_lookup, start, end)
    return AN.daily_service_share(staged, WH.stage_fhv(f.fhv_tripdata), start, end)


def staging_null_counts(spark: SparkSession, root: str, start: str = PERIOD_START,
                        end: str = PERIOD_END) -> DataFrame:
    """NULL counts of required columns of the staged feeds and the interval staging."""
    f = Feeds(spark, root)
    parts = [
        AN.null_counts(WH.stage_green(f.green_tripdata), "stage_green_trips", ["vendor_id", "pickup_datetime"]),
        AN.null_counts(WH.stage_yellow(f.yellow_tripdata), "stage_yellow_trips", ["vendor_id", "pickup_datetime"]),
        AN.null_counts(IV.stage_interval(_window_rows(f, start, end), f.payment_lookup, start, end),
                       "stage_interval_trips", ["pickup_datetime"]),
    ]
    return R.concat_batches(parts)


# ---------------------------------------------------------------- validation and quality


def raw_trip_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine raw green and yellow records with the rules they break; valid rows go on.

    Both sides are stored: valid rows as the staged input, the rest with
    their reasons in a quarantine table, which is returned.
    """
    f = Feeds(spark, root)
    dst = TB.new_work_dir(spark, "raw_trip_validation")
    bad_parts = []
    for service, raw in _taxi_feeds(f).items():
        valid, bad = VA.split_valid_and_quarantine(raw, service, f.taxi_zone_lookup)
        TB.replace_table(spark, valid, f"{dst}/valid_{service}")
        bad_parts.append(bad)
    TB.replace_table(spark, R.concat_batches(bad_parts), f"{dst}/quarantine")
    return TB.read_table(spark, f"{dst}/quarantine")


def negative_value_checks(spark: SparkSession, root: str) -> DataFrame:
    """Negative money and non-positive distance or passengers in the fact."""
    return VA.negative_value_checks(_fact(spark, root))


def unaccepted_codes(spark: SparkSession, root: str) -> DataFrame:
    """Staged code values outside their documented lists."""
    return VA.unaccepted_codes(union_trip_services(spark, root))


def orphan_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact trips whose zone ids have no zone row."""
    return VA.orphan_zone_trips(_fact(spark, root), WH.dim_zones(Feeds(spark, root).taxi_zone_lookup))


def source_freshness(spark: SparkSession, root: str, as_of: str = "2021-01-02 00:00:00") -> DataFrame:
    """Age of each taxi feed's latest pickup against 24 h and 48 h thresholds."""
    f = Feeds(spark, root)
    return VA.source_freshness({
        "green": (f.green_tripdata, "lpep_pickup_datetime"),
        "yellow": (f.yellow_tripdata, "tpep_pickup_datetime"),
    }, as_of)


def warehouse_full_build(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the stored warehouse; returns the stored fact."""
    f = Feeds(spark, root)
    dst = TB.new_work_dir(spark, "warehouse_full_build")
    return BU.build_warehouse(spark, dst, f.green_tripdata, f.yellow_tripdata, f.payment_type_lookup,
                              f.taxi_zone_lookup)


def quality_suite_report(spark: SparkSession, root: str) -> DataFrame:
    """Declared checks over a stored warehouse build, one row per check."""
    f = Feeds(spark, root)
    dst = TB.new_work_dir(spark, "quality_suite_report")
    BU.build_warehouse(spark, dst, f.green_tripdata, f.yellow_tripdata, f.payment_type_lookup, f.taxi_zone_lookup)
    return TB.read_table(spark, f"{dst}/checks")


# ---------------------------------------------------------------- loading and layout


def lake_export_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw file of the three feeds as its own data set; count rows per landed set."""
    f = Feeds(spark, root)
    dst = TB.new_work_dir(spark, "lake_export_by_file")
    for raw in _all_feeds(f).values():
        FI.export_by_source(raw, f"{dst}/lake")
    landed = spark.read.parquet(f"{dst}/lake")
    return landed.groupBy(F.col("filename").alias("source_file")).agg(F.count(F.lit(1)).alias("rows_in_file"))


def bulk_load_with_audit(spark: SparkSession, root: str) -> DataFrame:
    """Load each feed into one table, replacing it, and store an audit of rows and columns."""
    f = Feeds(spark, root)
    dst = TB.new_work_dir(spark, "bulk_load_with_audit")
    paths = {}
    for name in ("green_tripdata", "yellow_tripdata", "fhv_tripdata"):
        paths[name] = f"{dst}/{name}"
        FI.load_replace(spark, getattr(f, name), paths[name])
    TB.replace_table(spark, FI.load_audit(spark, paths), f"{dst}/load_audit")
    return spark.read.parquet(f"{dst}/load_audit")


def partitioned_trip_copy(spark: SparkSession, root: str) -> DataFrame:
    """Yellow feed exposed as an external table, copied partitioned by dropoff date, clustered by vendor."""
    dst = TB.new_work_dir(spark, "partitioned_trip_copy")
    raw = FI.external_table(spark, "yellow_tripdata_external", f"{root.rstrip('/')}/yellow_tripdata.parquet")
    FI.write_partitioned(spark, raw, f"{dst}/yellow_by_dropoff_date", "dropoff_date", "VendorID",
                         "tpep_dropoff_datetime")
    stored = spark.read.parquet(f"{dst}/yellow_by_dropoff_date")
    return stored.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "fare_amount",
                         "filename", "dropoff_date")


def seed_lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the three lookup tables from their seeds, check them, list (seed, id)."""
    f = Feeds(spark, root)
    dst = TB.new_work_dir(spark, "seed_lookup_load")
    ids = {"taxi_zone_lookup": "locationid", "payment_type_lookup": "payment_type",
           "payment_lookup": "payment_type_id"}
    parts, checks = [], []
    for seed, key in ids.items():
        loaded = FI.load_seed(spark, getattr(f, seed), f"{dst}/{seed}")
        checks += [Q.summarize(seed, "unique", key, Q.check_unique(loaded, key)),
                   Q.summarize(seed, "not_null", key, Q.check_not_null(loaded, key))]
        parts.append(loaded.select(F.lit(seed).alias("seed_name"), F.col(key).cast("bigint").alias("id")))
    checks.append(Q.summarize("payment_lookup", "not_null", "payment_type_name",
                              Q.check_not_null(spark.read.parquet(f"{dst}/payment_lookup"), "payment_type_name")))
    TB.replace_table(spark, R.concat_batches(checks), f"{dst}/checks")
    return R.concat_batches(parts)


# ---------------------------------------------------------------- sketches, graph and models


def _route_feeds(f: Feeds, with_fhv: bool) -> dict:
    feeds = {"green": (f.green_tripdata, "PULocationID", "DOLocationID"),
             "yellow": (f.yellow_tripdata, "PULocationID", "DOLocationID")}
    if with_fhv:
        feeds["fhv"] = (f.fhv_tripdata, "PUlocationID", "DOlocationID")
    return feeds


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fare and duration quantiles per service and month."""
    return AP.approx_fare_quantiles(_fact(spark, root))


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct zone pairs per service and file month."""
    return AP.approx_distinct_routes(_route_feeds(Feeds(spark, root), with_fhv=True))


def heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    """The fifty busiest pickup-dropoff zone pairs of the taxi feeds."""
    return AP.heavy_routes(_route_feeds(Feeds(spark, root), with_fhv=False))


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of zones in the trip network."""
    return GR.zone_flow_rank(_fact(spark, root))


def fare_model(spark: SparkSession, root: str) -> DataFrame:
    """Fare predictions for trips from July 2020 on."""
    return ML.fare_model(_fact(spark, root))


def tip_model(spark: SparkSession, root: str) -> DataFrame:
    """Tip-at-least-15-% scores for credit-card trips from July 2020 on."""
    return ML.tip_model(_fact(spark, root))


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Raw green and yellow records breaking each rule, per file month."""
    f = Feeds(spark, root)
    return VA.quarantine_trend(_taxi_feeds(f), f.taxi_zone_lookup)


def zone_pair_duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile trip minutes per zone pair and pickup hour."""
    return AP.zone_pair_duration_profile(_fact(spark, root))


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Account for every raw green and yellow record and its money, by service and pickup month."""
    f = Feeds(spark, root)
    raw = {"Green": (f.green_tripdata, "lpep_pickup_datetime"), "Yellow": (f.yellow_tripdata, "tpep_pickup_datetime")}
    return AN.feed_reconciliation(raw, clean_trips(spark, root))


def peak_active_trips(spark: SparkSession, root: str) -> DataFrame:
    """Most trips under way at one moment, per service and day."""
    return AN.peak_active_trips(fact_trips(spark, root))


def revenue_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue of each service and month as known after every monthly delivery."""
    f = Feeds(spark, root)
    dated = lambda raw: raw.withColumn("delivery", C.file_period("filename", "month"))
    return AN.revenue_by_delivery(WH.union_services(WH.stage_green(dated(f.green_tripdata), keep=["delivery"]), WH.stage_yellow(dated(f.yellow_tripdata), keep=["delivery"])))


def next_pickup_after_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """For each trip, the next trip of its service to start in the zone where it ended."""
    return DE.next_pickups(_fact(spark, root))


def zone_activity_spells(spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Busy and quiet spells of consecutive hours of each pickup zone."""
    return DE.activity_spells(_fact(spark, root), start, end)


def zone_demand_forecast(spark: SparkSession, root: str, month: dt.date = dt.date(2020, 12, 1)) -> DataFrame:
    """Daily trips of each pickup zone and service in a month, beside a forecast from the time before it."""
    return DE.demand_forecast(_fact(spark, root), month)


def feed_preview(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The earliest records of each taxi feed, for a first look at what its files hold."""
    parts = []
    for service, (raw, pickup, dropoff) in {"green": (Feeds(spark, root).green_tripdata, "lpep_pickup_datetime", "lpep_dropoff_datetime"),
                                            "yellow": (Feeds(spark, root).yellow_tripdata, "tpep_pickup_datetime", "tpep_dropoff_datetime")}.items():
        looked_at = raw.select(F.lit(service).alias("service"), F.col(pickup).alias("pickup_datetime"), F.col(dropoff).alias("dropoff_datetime"),
                               "PULocationID", "DOLocationID", "fare_amount", "total_amount", "filename")
        parts.append(R.preview(looked_at, rows, [F.col(c).asc_nulls_last() for c in looked_at.columns]))
    return R.concat_batches(parts)
