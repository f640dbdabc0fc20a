"""Re-runnable interval pipeline: ingest the monthly files touching a time
window, restage that window, rebuild its daily report, then check.

Stored tables (all under one destination folder):

* ``raw_trips``     normalized rows of the months read, replaced per run,
                    partitioned by service and file month;
* ``payment_lookup`` the payment seed, replaced per run;
* ``staged_trips``  deduplicated trips, partitioned by pickup date; a run
                    rewrites only the days its window covers;
* ``trips_report``  daily report, partitioned by month (a day's report is a
                    handful of rows), rewriting only the months a window touches;
* ``checks``        results of the data checks of each window's latest run.

Every dedup key holds its pickup time, so windows never share a duplicate,
and running windows in any order, or again, gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas as S
from tripmart.functions import columns as C
from tripmart.operators import quality as Q
from tripmart.operators import relational as R
from tripmart.sources import tables as TB

DEFAULT_SERVICES = ("green", "yellow")
#: Windows of a backfill that run at the same time.
WINDOWS_AT_ONCE = 6

STAGED_SCHEMA = ("pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id bigint, "
                 "dropoff_location_id bigint, fare_amount double, taxi_type string, payment_type_name string, "
                 "pickup_date date")
RAW_SCHEMA = ("pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id bigint, "
              "dropoff_location_id bigint, fare_amount double, payment_type bigint, taxi_type string, month string")
REPORT_SCHEMA = ("trip_date date, taxi_type string, payment_type string, trip_count bigint, total_fare double, "
                 "avg_fare double, report_month date")


# ---------------------------------------------------------------- month ranges


def _to_datetime(v) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(str(v))


def months_between(start, end) -> list[str]:
    """Every ``YYYY-MM`` from ``start``'s month to ``end``'s month, both included; none if reversed."""
    s, e = _to_datetime(start), _to_datetime(end)
    y, m = s.year, s.month
    out = []
    while (y, m) <= (e.year, e.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def months_touching_window(start, end) -> list[str]:
    """Months that share an instant with the half-open window ``[start, end)``."""
    s, e = _to_datetime(start), _to_datetime(end)
    if e <= s:
        return []
    return months_between(s, e - dt.timedelta(microseconds=1))


def following_months(month: str, n: int) -> list[str]:
    y, m = int(month[:4]), int(month[5:7])
    out = []
    for _ in range(n):
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(f"{y:04d}-{m:02d}")
    return out


# ---------------------------------------------------------------- ingestion


def normalize_trips(raw: DataFrame, service: str) -> DataFrame:
    """One service's raw rows in the eight-column ingestion layout.

    Times lose any fraction of a second; location ids become bigint; the
    payment code becomes bigint (text read leniently); ``month`` is the
    file's ``YYYY-MM``. No row is dropped. An unknown service or a missing
    column fails.
    """
    if service not in S.INGEST_SOURCE_COLUMNS:
        raise ValueError(f"unknown service {service!r}; expected one of {sorted(S.INGEST_SOURCE_COLUMNS)}")
    src = S.INGEST_SOURCE_COLUMNS[service]
    missing = [c for c in list(src.values()) + ["filename"] if c not in raw.columns]
    if missing:
        raise ValueError(f"{service} rows lack column(s) {missing}")
    return raw.select(
        C.truncate_to_second(F.col(src["pickup_datetime"]).cast(S.TS)).alias("pickup_datetime"),
        C.truncate_to_second(F.col(src["dropoff_datetime"]).cast(S.TS)).alias("dropoff_datetime"),
        F.col(src["pickup_location_id"]).cast("bigint").alias("pickup_location_id"),
        F.col(src["dropoff_location_id"]).cast("bigint").alias("dropoff_location_id"),
        F.col(src["fare_amount"]).cast("double").alias("fare_amount"),
        C.lenient_bigint(src["payment_type"]).alias("payment_type"),
        F.lit(service).alias("taxi_type"),
        C.file_period("filename", "month").alias("month"),
    )


def month_files(raw: DataFrame, service: str, months: Sequence[str]) -> DataFrame:
    """Rows of the service's monthly files for ``months``, chosen by file name.

    The test is a prefix match on the name, which Parquet can answer from
    row-group statistics, so other months are skipped at the scan.
    """
    if not months:
        return raw.limit(0)
    cond = None
    for m in months:
        c = F.col("filename").startswith(f"{service}_tripdata_{m}")
        cond = c if cond is None else (cond | c)
    return raw.where(cond)


def read_month_range(feeds: dict[str, DataFrame], start, end, services: Sequence[str] = DEFAULT_SERVICES,
                     months: Sequence[str] | None = None, pickup_window: tuple | None = None) -> DataFrame:
    """Normalized rows of every service's files for each month touching ``[start, end]``.

    Rows are kept whatever their pickup time, unless ``pickup_window`` (a
    half-open pair of whole-second bounds) is given: then only rows picked
    up inside it are read, and the bound reaches the scan. Dropping the
    fraction of a second never moves a time across a whole-second bound, so
    this equals filtering after normalization. ``months`` overrides the
    month list. Presence of each month is checked by
    ``check_months_present`` once the rows are stored.
    """
    months = list(months) if months is not None else months_between(start, end)
    if pickup_window is not None:
        lo, hi = (_to_datetime(b) for b in pickup_window)
        if lo.microsecond or hi.microsecond:
            raise ValueError("pickup window bounds must be whole seconds")
    parts = []
    for svc in services:
        if svc not in feeds or svc not in S.INGEST_SOURCE_COLUMNS:
            raise ValueError(f"unknown service {svc!r}")
        raw = month_files(feeds[svc], svc, months)
        if pickup_window is not None:
            raw = R.in_window(raw, S.INGEST_SOURCE_COLUMNS[svc]["pickup_datetime"], lo, hi)
        parts.append(normalize_trips(raw, svc))
    return R.concat_batches(parts)


def check_months_present(spark: SparkSession, raw_path: str, services: Sequence[str], months: Sequence[str],
                         optional: Sequence[str] = ()) -> None:
    """Fail when a requested month left no partition in the stored raw table.

    Reads only the partition folders, never the data.
    """
    fs = TB.Storage(spark, raw_path)
    missing = []
    for svc in services:
        have = {d.split("=", 1)[1] for d in fs.list_dirs(f"{raw_path}/taxi_type={svc}") if "=" in d}
        missing += [f"{svc} {m}" for m in months if m not in have and m not in optional]
    if missing:
        raise FileNotFoundError(f"no monthly file for: {', '.join(missing)}")


def landed_files(spark: SparkSession, feeds: dict[str, DataFrame] | str, services: Sequence[str]) -> dict[str, dict[str, str]]:
    """Months for which each service has a file, with a stamp that changes when a landed file is written anew.

    Reads file names only: a folder listing, or the name column of the given rows (whose stamps are empty).
    """
    out: dict[str, dict[str, str]] = {}
    if isinstance(feeds, str):
        fs = TB.Storage(spark, feeds)
        listed = [(f.getPath().getName(), f"{f.getLen()}-{f.getModificationTime()}") for f in fs.fs.listStatus(fs.p(feeds))]
        for svc in services:
            names = [(re.fullmatch(rf"{re.escape(svc)}_tripdata_(\d{{4}}-\d{{2}})\.parquet", name), stamp) for name, stamp in listed]
            out[svc] = {m[1]: stamp for m, stamp in names if m}
        return out
    for svc in services:
        if svc not in feeds:
            raise ValueError(f"unknown service {svc!r}")
        months = feeds[svc].select("filename").distinct().select(C.file_period("filename", "month").alias("m")).distinct().collect()
        out[svc] = {r["m"]: "" for r in sorted(months, key=lambda r: r["m"] or "") if r["m"]}
    return out


def file_contents(spark: SparkSession, feeds: dict[str, DataFrame] | str, services: Sequence[str],
                  known: dict[str, dict[str, dict]] | None = None) -> dict[str, dict[str, dict]]:
    """For every monthly file: its stamp, a mark of its rows, and the months in which it has pickups.

    The mark is the same for the same rows in any order. One scan covers all
    files of a service; a landed file whose stamp is in ``known`` isn't read.
    """
    known, out = known or {}, {}
    for svc, files in landed_files(spark, feeds, services).items():
        same = {m: old for m, old in known.get(svc, {}).items() if files.get(m) and old["stamp"] == files[m]}
        new = [m for m in files if m not in same]
        out[svc] = same
        if not new:
            continue
        if isinstance(feeds, str):
            rows = spark.read.parquet(*(f"{feeds.rstrip('/')}/{svc}_tripdata_{m}.parquet" for m in new)).withColumn("filename", F.col("_metadata.file_name"))
        else:
            rows = feeds[svc]
        row = F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns if c != "filename"))
        pickup = F.date_format(S.INGEST_SOURCE_COLUMNS[svc]["pickup_datetime"], "yyyy-MM")
        counted = (rows.select(C.file_period("filename", "month").alias("file"), pickup.alias("month"), row.alias("row"))
                   .groupBy("file", "month").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("row").alias("mixed"), F.sum(F.shiftright("row", 24)).alias("total")))
        found: dict[str, list] = {m: [] for m in new}
        for r in counted.collect():
            if r["file"] in found:
                found[r["file"]].append([r["month"] or "", r["n"], r["mixed"], r["total"]])
        for m, parts in found.items():
            mark = hashlib.sha256(json.dumps(sorted(parts)).encode()).hexdigest()
            out[svc][m] = {"stamp": files[m], "mark": mark, "months": sorted(part[0] for part in parts if part[0])}
    return out


def require_months(landed: dict[str, dict[str, str]], months: Sequence[str]) -> None:
    """Fail when a service has no file for one of ``months``."""
    missing = [f"{svc} {m}" for svc, have in landed.items() for m in months if m not in have]
    if missing:
        raise FileNotFoundError(f"no monthly file for: {', '.join(missing)}")


def ingest_trips(spark: SparkSession, feeds: dict[str, DataFrame] | str, raw_path: str, start, end,
                 services: Sequence[str] = DEFAULT_SERVICES, window: bool = False, landed: dict[str, dict] | None = None) -> DataFrame:
    """Replace the raw ingestion table with the files of the months touching the range.

    ``feeds`` is either each service's raw rows (carrying ``filename``) or
    a folder of landed ``{service}_tripdata_{YYYY-MM}.parquet`` files.

    With ``window=True`` the range is half-open and the table gets the rows
    picked up inside it from every file there is, however early or late they
    were filed; the bounds reach the scan, which skips the rest. A missing
    month of the range fails the run before the stored table changes.
    ``landed`` passes on the months that have files, if they are known.
    """
    if window:
        months = months_touching_window(start, end)
        landed = landed or landed_files(spark, feeds, services)
        require_months(landed, months)
        every = sorted({m for have in landed.values() for m in have})
        if isinstance(feeds, str):
            rows = read_month_files(spark, feeds, start, end, services, months=months, optional=every, pickup_window=(start, end))
        else:
            rows = read_month_range(feeds, start, end, services, every, pickup_window=(start, end))
        TB.replace_table(spark, rows, raw_path, partition_by=["taxi_type", "month"])
    else:
        months = months_between(start, end)
        rows = read_month_files(spark, feeds, start, end, services, months=months) if isinstance(feeds, str) else read_month_range(feeds, start, end, services, months)
        TB.replace_table(spark, rows, raw_path, partition_by=["taxi_type", "month"],
                         validate=lambda staged: check_months_present(spark, staged, services, months))
    return TB.read_table(spark, raw_path, schema=RAW_SCHEMA).select(*S.INGESTED_COLUMNS)


# ---------------------------------------------------------------- staging and report


def with_payment_name(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Payment name by code; NULL or unmatched codes give NULL (no defaults)."""
    return R.left_lookup(trips, lookup, F.col("payment_type"), "payment_type_id",
                         {"payment_type_name": "payment_type_name"}, max_rows=10_000)


def dedup_composite_key(trips: DataFrame) -> DataFrame:
    """One row per pickup, dropoff, both zones and fare; the service is not in the key.

    Survivor: smallest service name, then smallest payment name, NULL last.
    """
    order = [F.col("taxi_type").asc_nulls_last(), F.col("payment_type_name").asc_nulls_last()]
    order = R.total_order(trips, order, set(S.INTERVAL_KEY) | {"taxi_type", "payment_type_name"})
    return R.keep_first(trips, S.INTERVAL_KEY, order)


def stage_interval(raw: DataFrame, lookup: DataFrame, start, end) -> DataFrame:
    """Window filter, payment names, then deduplication: the seven staged columns."""
    df = R.in_window(raw, "pickup_datetime", start, end)
    df = with_payment_name(df, lookup)
    return dedup_composite_key(df).select(*S.INTERVAL_STAGED_COLUMNS)


def daily_trips_report(staged: DataFrame, start=None, end=None) -> DataFrame:
    """Trips, total fare and mean fare by pickup date, service and payment name.

    The fare is summed as an exact decimal and returned as a double, so the
    result does not depend on how rows are split across tasks.
    """
    df = staged if start is None else R.in_window(staged, "pickup_datetime", start, end)
    fare = F.col("fare_amount").cast("decimal(28,10)")
    df = df.select(C.calendar_date("pickup_datetime").alias("trip_date"), "taxi_type",
                   F.col("payment_type_name").alias("payment_type"), fare.alias("__fare"))
    agg = df.groupBy("trip_date", "taxi_type", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("__fare").alias("__sum"),
        F.count("__fare").alias("__n"),
    )
    return agg.select(
        "trip_date", "taxi_type", "payment_type", "trip_count",
        F.col("__sum").cast("double").alias("total_fare"),
        (F.col("__sum").cast("double") / F.col("__n")).cast("double").alias("avg_fare"),
    )


# ---------------------------------------------------------------- stored windows


def _days(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    out, d = [], start.date()
    while dt.datetime(d.year, d.month, d.day) < end:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def _months(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    return [dt.date(int(m[:4]), int(m[5:7]), 1) for m in months_touching_window(start, end)]


def replace_window(spark: SparkSession, path: str, batch: DataFrame, col: str, start, end,
                   partition_col: str, granularity: str = "timestamp", partition_grain: str = "day") -> None:
    """Delete the half-open window ``[start, end)`` of a date-partitioned table and insert ``batch``.

    The table is partitioned by the day (``partition_grain="day"``) or the
    first day of the month (``"month"``) of ``col``, in ``partition_col``.
    Only the partitions the window covers are rewritten; their stored rows
    outside the window (and NULL keys) stay. A batch row outside the window
    fails the run; an empty batch empties the window. At date granularity
    the bounds must fall at midnight.
    """
    s, e = _to_datetime(start), _to_datetime(end)
    if granularity == "date" and (s.time() != dt.time(0) or e.time() != dt.time(0)):
        raise ValueError(f"date-granular window bounds must be midnights, got {s} and {e}")
    lo, hi = R.as_literal(s), R.as_literal(e)
    if granularity == "date":
        lo, hi = R.as_literal(s.date(), "date"), R.as_literal(e.date(), "date")
    # A batch row outside the window fails the write itself, before any
    # stored partition changes, without a separate pass over the batch.
    outside = F.col(col).isNull() | (F.col(col) < lo) | (F.col(col) >= hi)
    guard = F.when(outside, F.raise_error(F.lit(f"batch holds rows with {col} outside [{s}, {e})")))
    batch = batch.where(guard.isNull())
    if partition_grain not in ("day", "month"):
        raise ValueError(f"unknown partition grain {partition_grain!r}")
    parts = _days(s, e) if partition_grain == "day" else _months(s, e)
    touched = [{partition_col: d.isoformat()} for d in parts]
    stored = TB.partition_rows(spark, path, touched)
    if stored is not None:
        keep = stored.where(F.col(col).isNull() | (F.col(col) < lo) | (F.col(col) >= hi))
        new_content = keep.unionByName(batch.select(*keep.columns))
    else:
        new_content = batch
    TB.rewrite_partitions(spark, path, R.few_files(new_content, partition_col), [partition_col], touched)


def check_payment_lookup(lookup: DataFrame) -> None:
    """Fail unless the payment ids are unique and neither an id nor a name is NULL."""
    broken = {"payment_type_id is NULL": Q.check_not_null(lookup, "payment_type_id"), "payment_type_name is NULL": Q.check_not_null(lookup, "payment_type_name"),
              "payment_type_id repeats": Q.check_unique(lookup, "payment_type_id")}
    found = [rule for rule, rows in broken.items() if not rows.isEmpty()]
    if found:
        raise ValueError(f"payment lookup: {', '.join(found)}")


def _require_midnights(s: dt.datetime, e: dt.datetime) -> None:
    if s.time() != dt.time(0) or e.time() != dt.time(0):
        raise ValueError("report windows must start and end at midnight")


def load_payment_lookup(spark: SparkSession, seed: DataFrame, dst: str) -> DataFrame:
    """Check the payment seed, replace the stored lookup with it and read that back."""
    check_payment_lookup(seed)
    TB.replace_table(spark, seed, f"{dst}/payment_lookup")
    return TB.read_table(spark, f"{dst}/payment_lookup")


def restage_window(spark: SparkSession, raw: DataFrame, lookup: DataFrame, dst: str, s: dt.datetime, e: dt.datetime) -> None:
    """Replace the window's staged rows with those of the ingested trips."""
    staged = stage_interval(raw, lookup, s, e).withColumn("pickup_date", C.calendar_date("pickup_datetime"))
    replace_window(spark, f"{dst}/staged_trips", staged, "pickup_datetime", s, e, "pickup_date")


def rebuild_report(spark: SparkSession, dst: str, s: dt.datetime, e: dt.datetime) -> None:
    """Replace the window's report days from its staged rows, then record the checks."""
    stored = TB.partition_rows(spark, f"{dst}/staged_trips", [{"pickup_date": d.isoformat()} for d in _days(s, e)])
    window_rows = R.in_window(spark.createDataFrame([], STAGED_SCHEMA) if stored is None else stored, "pickup_datetime", s, e)
    report = daily_trips_report(window_rows).withColumn("report_month", F.trunc("trip_date", "month"))
    replace_window(spark, f"{dst}/trips_report", report, "trip_date", s.date(), e.date(), "report_month", granularity="date", partition_grain="month")
    checks = R.concat_batches([
        Q.summarize("staged_trips", "not_null", "pickup_datetime", Q.check_not_null(window_rows, "pickup_datetime")),
        Q.summarize_scalar("staged_trips", "not_empty", "*", window_rows.agg(F.count(F.lit(1)).alias("n")),
                           lambda n: F.when(n > 0, 0).otherwise(1)),
        Q.summarize("trips_report", "non_negative", "trip_count",
                    Q.check_non_negative(TB.read_table(spark, f"{dst}/trips_report", schema=REPORT_SCHEMA)
                                         .where(F.col("report_month").isin(*_months(s, e))), "trip_count")),
    ])
    checks.coalesce(1).write.mode("overwrite").parquet(f"{dst}/checks/window_start={s:%Y-%m-%d}/window_end={e:%Y-%m-%d}")


def interval_run(spark: SparkSession, feeds: dict[str, DataFrame] | str, payment_seed: DataFrame, dst: str,
                 start, end, services: Sequence[str] = DEFAULT_SERVICES) -> DataFrame:
    """One run for the half-open window ``[start, end)``; returns the stored daily report.

    Steps: load the payment seed, ingest the trips of the window (replacing
    the raw table), restage the window, rebuild the window's report days,
    then record the checks. The report is rebuilt per whole day, so both
    bounds must be midnights.
    """
    s, e = _to_datetime(start), _to_datetime(end)
    _require_midnights(s, e)
    landed = landed_files(spark, feeds, services)
    require_months(landed, months_touching_window(s, e))
    lookup = load_payment_lookup(spark, payment_seed, dst)
    raw = ingest_trips(spark, feeds, f"{dst}/raw_trips", s, e, services, window=True, landed=landed)
    restage_window(spark, raw, lookup, dst, s, e)
    rebuild_report(spark, dst, s, e)
    return stored_report(spark, dst)


def stored_report(spark: SparkSession, dst: str) -> DataFrame:
    return TB.read_table(spark, f"{dst}/trips_report", schema=REPORT_SCHEMA).select(*S.REPORT_COLUMNS)


def stored_staged(spark: SparkSession, dst: str) -> DataFrame:
    return TB.read_table(spark, f"{dst}/staged_trips", schema=STAGED_SCHEMA).select(*S.INTERVAL_STAGED_COLUMNS)


def _run_log(dst: str, s: dt.datetime, e: dt.datetime) -> str:
    return f"{dst}/_runs/{s:%Y%m%dT%H%M%S}_{e:%Y%m%dT%H%M%S}.json"


def _stored_json(spark: SparkSession, path: str) -> dict:
    fs = TB.Storage(spark, path)
    return json.loads(fs.read_text(path)) if fs.exists(path) else {}


def files_of_window(contents: dict[str, dict[str, dict]], s: dt.datetime, e: dt.datetime) -> dict[str, dict[str, str]]:
    """Marks of the files of each service that have a pickup in a month of the window."""
    months = set(months_touching_window(s, e))
    return {svc: {m: f["mark"] for m, f in sorted(files.items()) if months & set(f["months"])} for svc, files in contents.items()}


def month_windows(start, end) -> list[tuple[dt.datetime, dt.datetime]]:
    """Calendar-month windows covering ``[start, end)``; the ends are clipped to the range."""
    s, e = _to_datetime(start), _to_datetime(end)
    out = []
    cur = s
    while cur < e:
        nxt = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        out.append((cur, min(nxt, e)))
        cur = nxt
    return out


def backfill(spark: SparkSession, feeds: dict[str, DataFrame] | str, payment_seed: DataFrame, dst: str, start, end,
             services: Sequence[str] = DEFAULT_SERVICES, resume: bool = True,
             windows: Sequence[tuple[dt.datetime, dt.datetime]] | None = None) -> list[tuple[dt.datetime, dt.datetime]]:
    """Run ``[start, end)`` as consecutive calendar-month windows; returns the windows that were run.

    Each window takes its rows from every file, so a trip lands in its
    pickup's window whenever it was filed. With ``resume``, a window is
    skipped if it was finished for the same services and the same content of
    all files with pickups in it. So a new or changed file re-runs the windows
    that it touches now or touched before, and no others.

    The trips of all these windows are ingested once. Windows of different
    months share no partition, so several are run at the same time.
    """
    wanted = list(windows or month_windows(start, end))
    pending = pending_windows(spark, feeds, dst, wanted, services, resume)
    if not pending:
        return []
    landed = {svc: dict.fromkeys(files) for svc, files in _stored_json(spark, f"{dst}/_runs/files.json").items() if svc in services}
    require_months(landed, sorted({m for s, e in wanted for m in months_touching_window(s, e)}))
    lookup = load_payment_lookup(spark, payment_seed, dst)
    first, last = min(s for s, _, _ in pending), max(e for _, e, _ in pending)
    raw = ingest_trips(spark, feeds, f"{dst}/raw_trips", first, last, services, window=True, landed=landed)

    def run(window: tuple[dt.datetime, dt.datetime, dict]) -> None:
        s, e, files = window
        restage_window(spark, raw, lookup, dst, s, e)
        rebuild_report(spark, dst, s, e)
        TB.Storage(spark, dst).write_text(_run_log(dst, s, e), json.dumps(files))

    months = [m for s, e, _ in pending for m in months_touching_window(s, e)]
    with ThreadPoolExecutor(WINDOWS_AT_ONCE if len(months) == len(set(months)) else 1) as pool:
        list(pool.map(run, pending))
    return [(s, e) for s, e, _ in pending]


def pending_windows(spark: SparkSession, feeds: dict[str, DataFrame] | str, dst: str, windows: Sequence[tuple[dt.datetime, dt.datetime]],
                    services: Sequence[str] = DEFAULT_SERVICES, resume: bool = True) -> list[tuple[dt.datetime, dt.datetime, dict]]:
    """Windows that aren't finished for the files as they are now, with the marks of their files.

    What is known of the files is stored beside the windows, so that landed files are read once.
    """
    path = f"{dst}/_runs/files.json"
    known = _stored_json(spark, path)
    contents = file_contents(spark, feeds, services, known)
    TB.Storage(spark, dst).write_text(path, json.dumps({**known, **contents}))
    judged = [(s, e, files_of_window(contents, s, e)) for s, e in windows]
    for s, e, _ in judged:
        _require_midnights(s, e)
    return [(s, e, files) for s, e, files in judged if not (resume and _stored_json(spark, _run_log(dst, s, e)) == files)]


def _window_totals(spark: SparkSession, dst: str, suffix: str) -> DataFrame:
    staged = stored_staged(spark, dst).select(F.trunc(F.to_date("pickup_datetime"), "month").alias("window_month"), F.col("fare_amount").cast("decimal(28,10)").alias("fare"))
    return staged.groupBy("window_month").agg(F.count(F.lit(1)).alias(f"rows_{suffix}"), F.coalesce(F.sum("fare").cast("double"), F.lit(0.0)).alias(f"fare_{suffix}"))


def backfill_changes(spark: SparkSession, feeds: dict[str, DataFrame] | str, payment_seed: DataFrame, dst: str, start, end,
                     services: Sequence[str] = DEFAULT_SERVICES) -> DataFrame:
    """Backfill again after files arrived anew; one row for each calendar month that was run, with its staged trips and fares before and after."""
    before = _window_totals(spark, dst, "before").checkpoint()
    ran = backfill(spark, feeds, payment_seed, dst, start, end, services)
    months = spark.createDataFrame([(s.date().replace(day=1),) for s, _ in ran], "window_month date")
    out = months.join(before, "window_month", "left").join(_window_totals(spark, dst, "after"), "window_month", "left")
    zero = {"rows_before": 0, "rows_after": 0, "fare_before": 0.0, "fare_after": 0.0}
    return out.select("window_month", *(F.coalesce(c, F.lit(z)).alias(c) for c, z in zero.items()))


def read_month_files(spark: SparkSession, root: str, start, end, services: Sequence[str] = DEFAULT_SERVICES,
                     late_months: int = 0, months: Sequence[str] | None = None,
                     optional: Sequence[str] = (), pickup_window: tuple | None = None) -> DataFrame:
    """Normalized rows of ``{root}/{service}_tripdata_{YYYY-MM}.parquet`` for every month touching ``[start, end]``.

    This is the layout monthly files land in. Missing requested files fail
    before anything is read (a listing only); ``late_months`` following
    files are added when they exist. The file name comes from each row's
    ``_metadata``, so every file is read by executors in one scan per service.
    """
    if months is None:
        months = months_between(start, end)
        optional = following_months(months[-1], late_months) if months else []
    months, extra = list(months), [m for m in optional if m not in months]
    fs = TB.Storage(spark, root)
    parts, missing = [], []
    for svc in services:
        if svc not in S.INGEST_SOURCE_COLUMNS:
            raise ValueError(f"unknown service {svc!r}")
        paths = []
        for m in months + extra:
            path = f"{root.rstrip('/')}/{svc}_tripdata_{m}.parquet"
            if fs.exists(path):
                paths.append(path)
            elif m in months:
                missing.append(path)
        if paths:
            raw = spark.read.parquet(*paths).withColumn("filename", F.col("_metadata.file_name"))
            if pickup_window is not None:
                raw = R.in_window(raw, S.INGEST_SOURCE_COLUMNS[svc]["pickup_datetime"], *(_to_datetime(b) for b in pickup_window))
            parts.append(normalize_trips(raw, svc))
    if missing:
        raise FileNotFoundError(f"no monthly file at: {', '.join(missing)}")
    if not parts:
        return spark.createDataFrame([], RAW_SCHEMA)
    return R.concat_batches(parts)
