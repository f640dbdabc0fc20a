"""Where and when trips start: the next pickup after a dropoff, busy and quiet spells, and a forecast of daily trips."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators import relational as R

# ---------------------------------------------------------------- next pickup


def next_pickups(fact: DataFrame) -> DataFrame:
    """Each trip with the next trip of its service to start in the zone where it ended.

    Each trip is read once and gives a start and an end. These are sorted
    together by service, zone and day, so a busy zone spreads over many tasks; from a day's last events the
    search goes on with the first starts of the next day that has any, which
    a small table of days holds. Every start knows the start after it, which
    is the answer where a trip would otherwise find itself.
    """
    event = lambda kind, zone, time: F.struct(F.lit(kind).alias("kind"), F.col(zone).alias("zone"), F.col(time).alias("time"))
    both = F.array(event(1, "pickup_location_id", "pickup_datetime"), event(0, "dropoff_location_id", "dropoff_datetime"))
    events = fact.select("service_type", "trip_id", F.explode(both).alias("event")).select("service_type", "trip_id", "event.*")
    events = events.withColumn("day", F.to_date("time")).where("zone IS NOT NULL AND day IS NOT NULL")
    events = events.withColumn("start", F.when(F.col("kind") == 1, F.struct(F.col("time").alias("at"), F.col("trip_id").alias("id"))))

    # Latest events first: what follows in time has been seen already.
    place = ["service_type", "zone", "day"]
    seen = Window.partitionBy(*place).orderBy(F.desc("time"), F.desc("kind"), F.desc("trip_id")).rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("next", F.last("start", ignorenulls=True).over(seen))
    pair = F.when(F.col("start").isNotNull(), F.struct("start", "next"))
    events = events.withColumn("found", F.last(pair, ignorenulls=True).over(seen))

    days = events.groupBy(*place).agg(F.min(pair).alias("first"))
    later = Window.partitionBy("service_type", "zone").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("then", F.last(F.col("first.start"), ignorenulls=True).over(later))
    first = F.when(F.col("first").isNotNull(), F.struct(F.col("first.start").alias("start"), F.coalesce("first.next", "then").alias("next")))
    days = days.withColumn("later", F.last(first, ignorenulls=True).over(later)).select(*place, "later")

    ended = events.where("kind = 0").join(days, place, "left")
    one = F.coalesce("found.start", "later.start")
    two = F.when(F.col("found").isNotNull(), F.coalesce("found.next", "later.start")).otherwise(F.col("later.next"))
    chosen = F.when(one["id"] == F.col("trip_id"), two).otherwise(one)
    answered = ended.select("trip_id", "service_type", F.col("zone").alias("dropoff_location_id"), F.col("time").alias("dropoff_datetime"), chosen.alias("next"))
    nowhere = fact.where("dropoff_datetime IS NULL OR dropoff_location_id IS NULL").select("trip_id", "service_type", "dropoff_location_id", "dropoff_datetime")
    seconds = (F.unix_micros(F.col("next.at").cast("timestamp")) - F.unix_micros(F.col("dropoff_datetime").cast("timestamp")))
    return answered.unionByName(nowhere, allowMissingColumns=True).select(
        "trip_id", "service_type", "dropoff_location_id", "dropoff_datetime", F.col("next.id").alias("next_trip_id"),
        F.col("next.at").alias("next_pickup_datetime"), F.floor(seconds / 1_000_000).cast("bigint").alias("wait_seconds"))


# ---------------------------------------------------------------- spells


def activity_spells(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Longest runs of busy or of quiet hours of each pickup zone in ``[start, end)``.

    An hour is busy if it has more pickups than the zone's mean per hour.
    Trips collapse to counts per zone and hour first, so a zone has as many
    rows as the period has hours, however many trips it has.
    """
    first, last = (dt.datetime.fromisoformat(b) for b in (start, end))
    hours = int((last - first).total_seconds() // 3600)
    at = F.floor((F.unix_seconds(F.col("pickup_datetime").cast("timestamp")) - F.unix_seconds(R.as_literal(first).cast("timestamp"))) / 3600).cast("int")
    counts = R.in_window(fact, "pickup_datetime", first, last).groupBy("pickup_location_id", at.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    totals = counts.groupBy("pickup_location_id").agg(F.sum("trips").alias("total"))
    every = totals.select("pickup_location_id", "total", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
    same_zone = F.col("e.pickup_location_id").eqNullSafe(F.col("c.pickup_location_id"))
    filled = every.alias("e").join(counts.alias("c"), same_zone & (F.col("e.hour") == F.col("c.hour")), "left").select(
        "e.pickup_location_id", "e.hour", F.coalesce("c.trips", F.lit(0)).alias("trips"), (F.coalesce("c.trips", F.lit(0)) * hours > F.col("total")).alias("busy"))
    zone = Window.partitionBy("pickup_location_id").orderBy("hour")
    changes = F.coalesce((F.col("busy") != F.lag("busy").over(zone)).cast("int"), F.lit(1))
    spells = filled.withColumn("change", changes).withColumn("spell", F.sum("change").over(zone))
    began = (R.as_literal(first) + F.make_dt_interval(hours=F.min("hour"))).cast("timestamp_ntz")
    return spells.groupBy("pickup_location_id", "spell", "busy").agg(began.alias("spell_start"), F.count(F.lit(1)).alias("hours"), F.sum("trips").alias("trips")).select(
        "pickup_location_id", "spell_start", F.when(F.col("busy"), "busy").otherwise("quiet").alias("activity"), "hours", "trips")


# ---------------------------------------------------------------- forecast

#: Months before the forecast one that the model learns from, and the weeks that its inputs look back on.
TRAINED_MONTHS, WEEKS = 5, 8
_INPUTS = ["last_week", "four_weeks", "eight_weeks", "level_week", "level_month"]


def _month_after(day: dt.date, n: int = 1) -> dt.date:
    month = day.year * 12 + day.month - 1 + n
    return dt.date(month // 12, month % 12 + 1, 1)


def _inputs(daily: DataFrame, series: DataFrame, month: dt.date) -> DataFrame:
    """A row for each series and day of a month, with inputs from the weeks before that month only."""
    age = F.datediff(F.lit(month), "trip_date")
    past = daily.where((age >= 1) & (age <= 7 * WEEKS)).withColumn("age", age)
    mean = lambda weeks: F.coalesce(F.sum(F.when(F.col("age") <= 7 * weeks, F.col("trips"))), F.lit(0)) / float(weeks)
    key = ["pickup_location_id", "service_type"]
    weekday = past.groupBy(*key, F.dayofweek("trip_date").alias("weekday")).agg(mean(1).alias("last_week"), mean(4).alias("four_weeks"), mean(8).alias("eight_weeks"))
    level = past.groupBy(*key).agg((mean(1) / 7).alias("level_week"), (mean(4) / 7).alias("level_month"))
    last = _month_after(month) - dt.timedelta(days=1)
    days = series.select(*key, F.explode(F.sequence(F.lit(month), F.lit(last))).alias("trip_date")).withColumn("weekday", F.dayofweek("trip_date"))
    return _null_safe_left(_null_safe_left(days, weekday, [*key, "weekday"]), level, key).fillna(0.0, _INPUTS)


def _null_safe_left(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which a null key meets a null key."""
    named = right.select(*(F.col(k).alias(f"_{k}") for k in keys), *(c for c in right.columns if c not in keys))
    same: Column = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(named, same, "left").drop(*(f"_{k}" for k in keys))


def demand_forecast(fact: DataFrame, month: dt.date) -> DataFrame:
    """Daily trips of each pickup zone and service in a month, beside a forecast from the time before it.

    A linear model weighs a zone's trips on the same weekday and its level
    over the last weeks. It learns these weights from the months before, each
    seen from its own first day, so no forecast looks ahead.
    """
    key = ["pickup_location_id", "service_type"]
    daily = fact.where("pickup_datetime IS NOT NULL").groupBy(*key, F.to_date("pickup_datetime").alias("trip_date")).agg(F.count(F.lit(1)).alias("trips")).checkpoint()
    known = daily.where(F.col("trip_date") < F.lit(month))
    series = known.select(*key).distinct()
    actual = lambda rows: _null_safe_left(rows, daily, [*key, "trip_date"]).fillna(0, ["trips"])
    learned = [actual(_inputs(known, known.where(F.col("trip_date") < F.lit(m)).select(*key).distinct(), m)) for m in (_month_after(month, -n) for n in range(1, TRAINED_MONTHS + 1))]
    assembler = VectorAssembler(inputCols=_INPUTS, outputCol="features")
    train = assembler.transform(R.concat_batches(learned)).withColumn("label", F.col("trips").cast("double"))
    model = LinearRegression(fitIntercept=False, regParam=1e-3, solver="normal").fit(train)
    scored = model.transform(assembler.transform(actual(_inputs(known, series, month))))
    return scored.select(*key, "trip_date", F.col("trips").cast("bigint").alias("trips"), F.greatest("prediction", F.lit(0.0)).alias("forecast"))
